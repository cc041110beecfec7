-- uses: release_entries
SELECT
    a.fase AS from_fase, b.fase AS to_fase, count(*) AS n_steps,
    count(*) / sum(count(*)) OVER (PARTITION BY a.fase) AS step_share
FROM release_entries AS a JOIN release_entries AS b USING (uf, numero, ano)
WHERE b.release_no = a.release_no + 1 AND a.fase IS NOT NULL AND b.fase IS NOT NULL
GROUP BY a.fase, b.fase
