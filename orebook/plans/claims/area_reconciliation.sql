-- uses: record_fates
SELECT
    numero, ano,
    coalesce(sum(area), 0) AS raw_ha,
    coalesce(sum(area) FILTER (fate = 'incomplete'), 0) AS incomplete_ha,
    coalesce(sum(area) FILTER (fate = 'copy'), 0) AS copy_ha,
    coalesce(sum(area) FILTER (fate = 'same_key'), 0) AS same_key_ha,
    coalesce(sum(area) FILTER (fate = 'kept'), 0) AS kept_ha,
    coalesce(sum(area) FILTER (fate = 'kept' AND nth > 1), 0) AS recounted_ha
FROM (
    SELECT
        numero, ano, fate, if(isnan(area_ha), NULL, area_ha) AS area,
        row_number() OVER (PARTITION BY numero, ano, fate, area_ha ORDER BY rec_id) AS nth
    FROM raw_claims JOIN record_fates USING (rec_id)
    WHERE numero IS NOT NULL AND ano IS NOT NULL
)
GROUP BY numero, ano
