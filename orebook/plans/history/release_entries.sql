-- uses: release_calendar
SELECT DISTINCT
    uf, released_at, release_no, next_at, numero, ano, if(isnan(area_ha), NULL, area_ha) AS area_ha,
    nullif(COLUMNS('fase|ult_evento|nome|subs|uso'), 'DADO NÃO CADASTRADO')
FROM claim_history JOIN release_calendar USING (uf, released_at)
WHERE numero IS NOT NULL AND ano IS NOT NULL
QUALIFY rec_id = min(rec_id) OVER (PARTITION BY uf, released_at, numero, ano)
