-- uses: release_entries, release_calendar
SELECT
    as_of, uf, fase, released_at, count(*) AS n_processes, coalesce(sum(area_ha), 0) AS area_ha
FROM (
    SELECT midnight::DATE AS as_of, uf, max(released_at) AS released_at
    FROM generate_series(DATE '2024-02-01', DATE '2024-07-01', INTERVAL 1 MONTH) AS days(midnight)
    JOIN release_calendar ON released_at < midnight
    GROUP BY ALL
)
JOIN release_entries USING (uf, released_at)
WHERE fase IS NOT NULL
GROUP BY ALL
