SELECT
    nome,
    count(*) AS n_processes,
    coalesce(sum(area_ha) FILTER (NOT isnan(area_ha)), 0) AS area_ha,
    count(DISTINCT subs) AS n_substances,
    first(subs ORDER BY n DESC, subs) FILTER (subs IS NOT NULL) AS main_subs,
    coalesce(any_value(n_states), 0) AS n_states
FROM (SELECT *, count(*) OVER (PARTITION BY nome, subs) AS n FROM db_processos)
LEFT JOIN (
    SELECT nome, count(DISTINCT estado) AS n_states
    FROM db_processos JOIN db_fases USING (numero, ano)
    GROUP BY nome
) USING (nome)
WHERE nome IS NOT NULL
GROUP BY nome
