-- uses: valid_processos, valid_fases
SELECT
    'processos' AS table_name, count(*) AS n_rows, count(*) AS n_processes,
    coalesce(sum(area_ha), 0) AS area_ha
FROM valid_processos
UNION ALL
SELECT 'fases', count(*), count(DISTINCT (numero, ano)), NULL FROM valid_fases
