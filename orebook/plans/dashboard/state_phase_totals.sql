WITH phases AS (SELECT * FROM db_fases WHERE estado IS NOT NULL AND fase IS NOT NULL)
SELECT
    grain, estado, fase, count(*) AS n_processes,
    coalesce(sum(area_ha) FILTER (NOT isnan(area_ha)), 0) AS area_ha
FROM (
    SELECT numero, ano, 'both' AS grain, estado, fase FROM phases
    UNION SELECT numero, ano, 'state', estado, NULL FROM phases
    UNION SELECT numero, ano, 'phase', NULL, fase FROM phases
    UNION SELECT numero, ano, 'all', NULL, NULL FROM phases
)
JOIN db_processos USING (numero, ano)
GROUP BY grain, estado, fase
