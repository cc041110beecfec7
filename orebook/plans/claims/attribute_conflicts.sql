-- uses: claim_attributes
SELECT
    numero, ano, column_name,
    count(DISTINCT value) AS n_values,
    first(value ORDER BY uf, rec_id) AS chosen_value,
    first(value ORDER BY n DESC, value) AS commonest_value
FROM (
    SELECT *, count(*) OVER (PARTITION BY numero, ano, column_name, value) AS n
    FROM claim_attributes
)
GROUP BY numero, ano, column_name
HAVING n_values > 1
