SELECT
    subs,
    count(*) AS n_holders,
    sum(held) AS area_ha,
    max(share) AS top1_share,
    list_sum(max(share, 4)) AS top4_share,
    sum(share * share) AS hhi
FROM (
    SELECT subs, sum(area_ha) AS held, held / sum(held) OVER (PARTITION BY subs) AS share
    FROM db_processos
    WHERE subs IS NOT NULL AND nome IS NOT NULL AND isfinite(area_ha) AND area_ha > 0
    GROUP BY subs, nome
)
GROUP BY subs
