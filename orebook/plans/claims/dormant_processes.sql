-- uses: parse_last_event
SELECT
    numero, ano, event_date, (DATE '2024-07-01' - event_date)::INT AS idle_days,
    cod_ult, uf, fase, nome
FROM raw_claims JOIN parse_last_event USING (rec_id)
WHERE numero IS NOT NULL AND ano IS NOT NULL AND event_date <= DATE '2024-07-01'
QUALIFY row_number() OVER (PARTITION BY numero, ano ORDER BY event_date DESC, rec_id) = 1
    AND event_date < DATE '2019-07-01'
