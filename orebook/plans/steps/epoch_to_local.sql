SELECT *, make_timestamp((ctime_s - 3 * 3600) * 1000000) AS written_at FROM stored_files
