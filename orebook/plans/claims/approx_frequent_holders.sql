SELECT nome, count(*) AS n_records
FROM raw_claims
WHERE nome NOT IN ('', 'DADO NÃO CADASTRADO')
GROUP BY nome
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
