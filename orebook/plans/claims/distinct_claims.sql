SELECT min(rec_id) AS rec_id, * EXCLUDE (rec_id), count(*) AS n_copies FROM raw_claims GROUP BY ALL
