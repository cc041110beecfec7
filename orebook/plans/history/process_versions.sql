-- uses: release_entries
SELECT
    uf, numero, ano,
    min(released_at) AS valid_from,
    last(next_at ORDER BY released_at) AS valid_to,
    fase, nome, area_ha,
    count(*) AS n_releases
FROM (
    SELECT *, release_no - row_number() OVER (
        PARTITION BY uf, numero, ano, fase, nome, area_ha ORDER BY release_no
    ) AS period
    FROM release_entries
)
GROUP BY uf, numero, ano, fase, nome, area_ha, period
