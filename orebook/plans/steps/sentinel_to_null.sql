SELECT
    rec_id, nullif(uf, 'DADO NÃO CADASTRADO') AS uf, numero, ano, area_ha,
    nullif(COLUMNS('fase|ult_evento|nome|subs|uso|poligono'), 'DADO NÃO CADASTRADO')
FROM raw_claims
