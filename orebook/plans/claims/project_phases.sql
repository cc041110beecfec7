-- uses: clean_claims, na_tokens
SELECT
    numero, ano, mes, dia,
    if(fase IN (FROM na_tokens), NULL, fase) AS fase,
    if(uf IN (FROM na_tokens), NULL, uf) AS estado
FROM clean_claims
