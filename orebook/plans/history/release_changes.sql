-- uses: release_entries, release_calendar
SELECT
    uf, calendar.released_at, numero, ano, previous_at,
    CASE WHEN a.numero IS NULL THEN 'added' WHEN b.numero IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    if(change_kind = 'changed', concat_ws(
        ',',
        if(a.area_ha IS DISTINCT FROM b.area_ha, 'area_ha', NULL),
        if(a.fase IS DISTINCT FROM b.fase, 'fase', NULL),
        if(a.ult_evento IS DISTINCT FROM b.ult_evento, 'ult_evento', NULL),
        if(a.nome IS DISTINCT FROM b.nome, 'nome', NULL),
        if(a.subs IS DISTINCT FROM b.subs, 'subs', NULL),
        if(a.uso IS DISTINCT FROM b.uso, 'uso', NULL)
    ), NULL) AS changed_columns
FROM (SELECT * REPLACE (release_no + 1 AS release_no) FROM release_entries) AS a
FULL JOIN release_entries AS b USING (uf, release_no, numero, ano)
JOIN release_calendar AS calendar USING (uf, release_no)
WHERE release_no > 1 AND changed_columns IS DISTINCT FROM ''
