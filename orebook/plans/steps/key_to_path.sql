SELECT archive_id, code || '.dbf' AS member_name, 'export/' || code || '.csv' AS export_path
FROM (SELECT *, if(file_name LIKE '%.zip', file_name[:-5], NULL) AS code FROM claim_archives)
