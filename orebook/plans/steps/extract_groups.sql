SELECT rec_id, unnest(if(
    regexp_matches(ult_evento, '\d+ - .* EM \d{2}/\d{2}/\d{4}'),
    regexp_extract(
        ult_evento, '(\d+) - (.*) EM (\d{2})/(\d{2})/\d{4}', ['cod_ult', 'desc_ult', 'dia', 'mes']
    ),
    NULL
))
FROM raw_claims
