SELECT site_id, uf, file_path, make_timestamp((ctime_s - 3 * 3600) * 1000000) AS loaded_at
FROM stored_files
JOIN state_codes ON string_split(file_path, '/')[-1] = uf || '.parquet'
WHERE ctime_s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, uf ORDER BY ctime_s DESC, file_path) = 1
