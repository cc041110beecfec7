SELECT
    processes.* REPLACE (coalesce(if(isnan(area_ha), NULL, area_ha), 0) AS area_ha),
    estados, fases, coalesce(n_states, 0) AS n_states, coalesce(n_phases, 0) AS n_phases
FROM db_processos AS processes
LEFT JOIN (
    SELECT
        numero, ano,
        string_agg(DISTINCT estado, '|' ORDER BY estado) AS estados,
        string_agg(DISTINCT fase, '|' ORDER BY fase) AS fases,
        count(DISTINCT estado) AS n_states,
        count(DISTINCT fase) AS n_phases
    FROM db_fases
    GROUP BY numero, ano
) USING (numero, ano)
