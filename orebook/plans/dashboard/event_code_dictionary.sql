SELECT
    cod_ult,
    first(desc_ult ORDER BY n DESC, desc_ult) FILTER (desc_ult IS NOT NULL) AS desc_ult,
    count(DISTINCT desc_ult) AS n_wordings,
    count(*) AS n_processes
FROM (SELECT *, count(*) OVER (PARTITION BY cod_ult, desc_ult) AS n FROM db_processos)
WHERE cod_ult IS NOT NULL
GROUP BY cod_ult
