-- uses: listing_manifest
WITH fetches AS (
    SELECT site_id, page_id, fetched_at,
        page_id IN (SELECT page_id FROM listing_manifest) AS is_good
    FROM listing_pages
), stretches AS (
    SELECT *, count(*) FILTER (is_good) OVER so_far AS n_good,
        max(fetched_at) FILTER (is_good) OVER so_far AS last_good_at
    FROM fetches
    WINDOW so_far AS (PARTITION BY site_id ORDER BY fetched_at, page_id)
), totals AS (
    SELECT site_id, count(*) FILTER (is_good) AS all_good FROM fetches GROUP BY site_id
)
SELECT site_id, first(page_id ORDER BY fetched_at, page_id) AS first_page_id,
    min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at, count(*) AS n_fetches,
    last_good_at, n_good = all_good AS is_ongoing
FROM stretches JOIN totals USING (site_id)
WHERE NOT is_good
GROUP BY site_id, n_good, all_good, last_good_at
