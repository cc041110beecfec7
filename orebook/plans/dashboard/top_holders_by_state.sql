SELECT
    estado,
    (row_number() OVER (PARTITION BY estado ORDER BY round(area_ha, 2) DESC, nome))::INT AS place,
    nome, n_processes, area_ha
FROM (
    SELECT
        estado, nome, count(*) AS n_processes,
        coalesce(sum(area_ha) FILTER (NOT isnan(area_ha)), 0) AS area_ha
    FROM db_processos JOIN (SELECT DISTINCT numero, ano, estado FROM db_fases) USING (numero, ano)
    WHERE nome IS NOT NULL AND estado IN (FROM state_codes)
    GROUP BY estado, nome
)
QUALIFY place <= 10
