-- uses: listing_manifest
SELECT
    site_id, uf,
    sum(n)::BIGINT AS n_pages,
    count(*) AS n_versions,
    max(modified_at) AS latest_at,
    avg(gap) / 3600 AS mean_gap_hours,
    max(gap) / 3600 AS max_gap_hours
FROM (
    SELECT
        site_id, uf, modified_at, count(*) AS n,
        epoch(modified_at - lag(modified_at) OVER (PARTITION BY site_id, uf ORDER BY modified_at))
            AS gap
    FROM listing_manifest
    GROUP BY site_id, uf, modified_at
)
GROUP BY site_id, uf
