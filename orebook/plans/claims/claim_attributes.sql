-- uses: clean_claims, na_tokens
SELECT numero, ano, uf, rec_id, column_name, value
FROM (UNPIVOT clean_claims ON nome, subs, uso, cod_ult, desc_ult INTO NAME column_name VALUE value)
WHERE value NOT IN (FROM na_tokens)
