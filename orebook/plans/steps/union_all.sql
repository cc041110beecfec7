SELECT * FROM raw_claims UNION ALL BY NAME SELECT * FROM claim_history
