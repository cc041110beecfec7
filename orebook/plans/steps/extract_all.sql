-- Of the entities, only the no-break space is decoded: it alone occurs inside entries.
WITH texts AS (
    SELECT page_id, replace(
        regexp_replace(
            html, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>|<[a-z/!?][^>]*>', '', 'g'
        ),
        '&nbsp;', chr(160)
    ) AS text
    FROM listing_pages
),
entries AS (
    SELECT page_id, regexp_extract_all(
        replace(replace(string_split(text, '[To Parent Directory]')[2], '  ', ' '), '  ', ''),
        '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2} [AP]M[\s\v\x85\pZ]?\d+ [A-Z]{2}.zip'
    ) AS found
    FROM texts
)
SELECT
    page_id,
    (ordinal - 1)::INT AS position,
    regexp_extract(entry, '^.*?[AP]M') AS listed_time,
    right(entry, 6)[:2] AS uf
FROM (SELECT page_id, unnest(found) AS entry, generate_subscripts(found, 1) AS ordinal FROM entries)
