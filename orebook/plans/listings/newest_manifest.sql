-- uses: listing_manifest
SELECT * FROM listing_manifest
QUALIFY rank() OVER (PARTITION BY site_id ORDER BY fetched_at DESC, page_id DESC) = 1
