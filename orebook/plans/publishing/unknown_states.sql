SELECT
    estado,
    count(*) AS n_rows,
    count(DISTINCT (numero, ano)) FILTER (numero IS NOT NULL AND ano IS NOT NULL) AS n_processes
FROM db_fases
WHERE estado NOT IN (FROM state_codes)
GROUP BY estado
