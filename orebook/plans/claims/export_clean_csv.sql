-- uses: clean_claims
SELECT
    numero, ano, nullif(uf, '') AS uf, area_ha,
    nullif(COLUMNS('fase|nome|subs|uso|cod_ult|desc_ult|dia|mes'), ''),
    row_number() OVER (PARTITION BY uf ORDER BY rec_id) - 1 AS rec
FROM clean_claims
