SELECT numero, ano, coalesce(sum(area_ha) FILTER (NOT isnan(area_ha)), 0) AS area_ha
FROM raw_claims
GROUP BY numero, ano
