WITH years AS (
    SELECT
        subs, ano, count(*) AS n_processes,
        coalesce(sum(area_ha) FILTER (NOT isnan(area_ha)), 0) AS area_ha
    FROM db_processos
    WHERE subs IS NOT NULL AND regexp_full_match(ano, '[0-9]{4}')
    GROUP BY subs, ano
)
SELECT
    a.*,
    a.n_processes - coalesce(b.n_processes, 0) AS yearly_change,
    (sum(a.n_processes) OVER so_far)::BIGINT AS running_processes,
    sum(a.area_ha) OVER so_far AS running_ha
FROM years AS a LEFT JOIN years AS b ON a.subs = b.subs AND b.ano::INT = a.ano::INT - 1
WINDOW so_far AS (PARTITION BY a.subs ORDER BY a.ano)
