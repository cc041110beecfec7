-- uses: release_entries, phase_transitions
WITH RECURSIVE outlook AS (
    SELECT uf, 0 AS step_no, fase, count(*)::DOUBLE AS expected_processes
    FROM release_entries
    WHERE next_at IS NULL AND fase IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT
        uf, step_no + 1, coalesce(to_fase, fase), sum(expected_processes * coalesce(step_share, 1))
    FROM outlook LEFT JOIN phase_transitions ON fase = from_fase
    WHERE step_no < 12
    GROUP BY ALL
)
SELECT * FROM outlook WHERE step_no > 0
