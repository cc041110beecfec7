-- uses: newest_manifest, file_inventory
SELECT
    site_id, uf, modified_at, loaded_at,
    if(loaded_at IS NULL, 'missing', 'older') AS reason,
    url || uf || '.zip' AS archive_url
FROM newest_manifest
JOIN listing_pages USING (page_id, site_id)
LEFT JOIN file_inventory USING (site_id, uf)
WHERE loaded_at IS NULL OR loaded_at < modified_at
