SELECT
    nome, name_key,
    first(nome) OVER (PARTITION BY name_key ORDER BY n_records DESC, nome) AS usual_nome,
    count(*) OVER (PARTITION BY name_key) AS n_spellings,
    n_records
FROM (
    SELECT
        nome,
        upper(trim(regexp_replace(strip_accents(nome), '[^A-Za-z0-9]+', ' ', 'g'))) AS name_key,
        count(*) AS n_records
    FROM raw_claims
    GROUP BY nome
)
WHERE name_key NOT IN ('', 'DADO NAO CADASTRADO')
