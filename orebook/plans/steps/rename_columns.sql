SELECT * RENAME (uf AS estado) FROM raw_claims
