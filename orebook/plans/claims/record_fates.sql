-- uses: sentinel_to_null, distinct_claims
SELECT
    rec_id,
    CASE
        WHEN missing_columns IS NOT NULL THEN 'incomplete'
        WHEN rec_id = first_id THEN 'kept'
        WHEN rec_id NOT IN (SELECT rec_id FROM distinct_claims) THEN 'copy'
        ELSE 'same_key'
    END AS fate,
    missing_columns,
    if(missing_columns IS NULL, first_id, NULL) AS kept_rec_id
FROM (
    SELECT
        rec_id,
        nullif(concat_ws(
            ',',
            if(numero IS NULL, 'numero', NULL), if(ano IS NULL, 'ano', NULL),
            if(nome IS NULL, 'nome', NULL), if(fase IS NULL, 'fase', NULL),
            if(uf IS NULL, 'uf', NULL)
        ), '') AS missing_columns,
        min(rec_id) FILTER (nome IS NOT NULL) OVER (PARTITION BY numero, ano, fase, uf) AS first_id
    FROM sentinel_to_null
)
