-- uses: newest_manifest, stale_states
SELECT
    site_id, page_id, count(uf) AS n_listed, count(reason) AS n_stale, n_stale > 0 AS needs_run
FROM (SELECT DISTINCT site_id FROM listing_pages)
LEFT JOIN newest_manifest USING (site_id)
LEFT JOIN stale_states USING (site_id, uf)
GROUP BY site_id, page_id
