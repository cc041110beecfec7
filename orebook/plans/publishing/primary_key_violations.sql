SELECT * FROM (
    SELECT
        'processos' AS table_name, numero, ano, NULL AS fase, NULL AS estado, count(*) AS n_rows,
        (numero || ano) IS NULL AS has_null
    FROM db_processos
    GROUP BY numero, ano
    UNION ALL
    SELECT 'fases', numero, ano, fase, estado, count(*), (numero || ano || fase || estado) IS NULL
    FROM db_fases
    GROUP BY numero, ano, fase, estado
)
WHERE n_rows > 1 OR has_null
