-- uses: drop_incomplete, extract_groups
SELECT
    numero::VARCHAR AS numero, ano::VARCHAR AS ano, uf,
    if(isnan(area_ha), NULL, area_ha) AS area_ha,
    fase, nome, subs, uso, cod_ult, desc_ult, dia, mes, rec_id
FROM drop_incomplete
JOIN extract_groups USING (rec_id)
QUALIFY rec_id = min(rec_id) OVER (PARTITION BY numero, ano, fase, uf)
