-- uses: extract_groups
SELECT
    rec_id,
    CASE
        WHEN coalesce(ult_evento, '') IN ('', 'DADO NÃO CADASTRADO') THEN 'missing'
        WHEN cod_ult IS NULL THEN 'unmatched'
        WHEN event_date IS NULL THEN 'bad_date'
        ELSE 'ok'
    END AS status,
    cod_ult, desc_ult, event_date
FROM (
    SELECT
        *,
        regexp_extract(ult_evento, '\d+ - .* EM \d{2}/\d{2}/(\d{4})', 1) AS event_year,
        try_cast(nullif(event_year, '0000') || '-' || mes || '-' || dia AS DATE) AS event_date
    FROM raw_claims JOIN extract_groups USING (rec_id)
)
