SELECT * FROM raw_claims QUALIFY rec_id = min(rec_id) OVER (PARTITION BY numero, ano, fase, uf)
