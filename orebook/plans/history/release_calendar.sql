SELECT
    uf, released_at,
    row_number() OVER in_state AS release_no,
    lag(released_at) OVER in_state AS previous_at,
    lead(released_at) OVER in_state AS next_at
FROM (SELECT DISTINCT uf, released_at FROM claim_history)
WINDOW in_state AS (PARTITION BY uf ORDER BY released_at)
