-- uses: text_cells
SELECT
    uf, column_name,
    count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (value = 'DADO NÃO CADASTRADO') AS n_placeholder,
    count(*) FILTER (replace(value, ' ', '') = '') AS n_blank,
    count(DISTINCT value) AS n_distinct,
    max(length(value))::INT AS max_chars
FROM text_cells
GROUP BY uf, column_name
