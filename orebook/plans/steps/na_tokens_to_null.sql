-- uses: na_tokens
SELECT * REPLACE (
    if(uf IN (FROM na_tokens), NULL, uf) AS uf,
    if(fase IN (FROM na_tokens), NULL, fase) AS fase,
    if(ult_evento IN (FROM na_tokens), NULL, ult_evento) AS ult_evento,
    if(nome IN (FROM na_tokens), NULL, nome) AS nome,
    if(subs IN (FROM na_tokens), NULL, subs) AS subs,
    if(uso IN (FROM na_tokens), NULL, uso) AS uso,
    if(poligono IN (FROM na_tokens), NULL, poligono) AS poligono
)
FROM raw_claims
