SELECT rec_id, numero::VARCHAR AS numero, ano::VARCHAR AS ano FROM raw_claims
