SELECT
    numero, ano,
    first(nome ORDER BY uf, rec_id) FILTER (nome IS NOT NULL) AS nome,
    first(subs ORDER BY uf, rec_id) FILTER (subs IS NOT NULL) AS subs,
    first(uso ORDER BY uf, rec_id) FILTER (uso IS NOT NULL) AS uso
FROM raw_claims
GROUP BY numero, ano
