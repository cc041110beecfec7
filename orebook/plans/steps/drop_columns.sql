SELECT * EXCLUDE (ult_evento, poligono) FROM raw_claims
