-- uses: summarize_processes
SELECT *
FROM summarize_processes
FULL JOIN (
    SELECT numero, ano, count(*) AS n_published_fases FROM db_fases GROUP BY numero, ano
) USING (numero, ano)
