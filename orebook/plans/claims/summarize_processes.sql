-- uses: clean_claims, na_tokens
SELECT
    numero, ano,
    first(nome ORDER BY uf, rec_id) FILTER (nome NOT IN (FROM na_tokens)) AS nome,
    coalesce(sum(area_ha), 0) AS area_ha,
    first(subs ORDER BY uf, rec_id) FILTER (subs NOT IN (FROM na_tokens)) AS subs,
    first(uso ORDER BY uf, rec_id) FILTER (uso NOT IN (FROM na_tokens)) AS uso,
    first(cod_ult ORDER BY uf, rec_id) FILTER (cod_ult IS NOT NULL) AS cod_ult,
    first(desc_ult ORDER BY uf, rec_id) FILTER (desc_ult NOT IN (FROM na_tokens)) AS desc_ult
FROM clean_claims
GROUP BY numero, ano
