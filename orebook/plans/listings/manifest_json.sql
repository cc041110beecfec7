-- uses: listing_manifest, extract_all
SELECT
    page_id,
    count(*) AS n_states,
    '{' || string_agg('"' || uf || '": "' || modified_at || '"', ', ' ORDER BY position) || '}'
        AS manifest
FROM listing_manifest
JOIN (SELECT page_id, uf, min(position) AS position FROM extract_all GROUP BY ALL)
    USING (page_id, uf)
GROUP BY page_id
