SELECT rec_id, uf, column_name, value
FROM raw_claims UNPIVOT INCLUDE NULLS (value FOR column_name IN (fase, ult_evento, nome, subs, uso))
