WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY estado) AS in_state
    FROM (SELECT DISTINCT numero, ano, estado FROM db_fases)
    WHERE numero IS NOT NULL AND ano IS NOT NULL AND estado IN (FROM state_codes)
)
SELECT
    a.estado AS estado_a, b.estado AS estado_b, count(*) AS n_processes,
    count(*) / (a.in_state + b.in_state - count(*)) AS overlap_share
FROM placed AS a JOIN placed AS b USING (numero, ano)
WHERE a.estado < b.estado
GROUP BY a.estado, b.estado, a.in_state, b.in_state
