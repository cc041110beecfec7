-- uses: extract_all
SELECT * FROM extract_all QUALIFY position = max(position) OVER (PARTITION BY page_id, uf)
