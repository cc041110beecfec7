-- uses: sentinel_to_null
SELECT * FROM sentinel_to_null
WHERE numero IS NOT NULL AND ano IS NOT NULL AND nome IS NOT NULL AND fase IS NOT NULL
    AND uf IS NOT NULL
