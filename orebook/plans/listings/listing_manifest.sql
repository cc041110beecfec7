-- uses: parse_listing_time
SELECT page_id, site_id, fetched_at, uf, modified_at
FROM (
    SELECT * FROM parse_listing_time
    QUALIFY position = max(position) OVER (PARTITION BY page_id, uf)
)
JOIN listing_pages USING (page_id)
QUALIFY bool_and(modified_at IS NOT NULL AND uf IN (FROM state_codes)) OVER (PARTITION BY page_id)
