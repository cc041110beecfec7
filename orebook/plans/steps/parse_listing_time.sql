-- uses: extract_all
SELECT *, try_strptime(listed_time, '%m/%d/%Y %I:%M %p') AS modified_at FROM extract_all
