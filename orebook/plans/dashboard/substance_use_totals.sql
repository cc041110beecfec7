SELECT
    subs, uso,
    count(*) AS n_processes,
    count(DISTINCT nome) AS n_holders,
    coalesce(sum(area_ha) FILTER (NOT isnan(area_ha)), 0) AS area_ha,
    median(area_ha) FILTER (NOT isnan(area_ha)) AS median_ha,
    count(*) / sum(count(*)) OVER (PARTITION BY subs) AS use_share
FROM db_processos
GROUP BY subs, uso
