-- uses: summarize_processes
SELECT
    numero, ano,
    CASE WHEN n_old = 0 THEN 'insert' WHEN n_new = 0 THEN 'delete' ELSE 'update' END AS action,
    if(action = 'update', changed, NULL) AS changed_columns,
    n_old
FROM (
    SELECT numero, ano, count(a.numero) AS n_new, count(b.numero) AS n_old, concat_ws(
        ',',
        if(bool_or(a.nome IS DISTINCT FROM b.nome), 'nome', NULL),
        if(
            bool_or(abs(a.area_ha - if(NOT isnan(b.area_ha), b.area_ha, 0)) > 0.001),
            'area_ha', NULL
        ),
        if(bool_or(a.subs IS DISTINCT FROM b.subs), 'subs', NULL),
        if(bool_or(a.uso IS DISTINCT FROM b.uso), 'uso', NULL),
        if(bool_or(a.cod_ult IS DISTINCT FROM b.cod_ult), 'cod_ult', NULL),
        if(bool_or(a.desc_ult IS DISTINCT FROM b.desc_ult), 'desc_ult', NULL)
    ) AS changed
    FROM summarize_processes AS a FULL JOIN db_processos AS b USING (numero, ano)
    WHERE numero IS NOT NULL AND ano IS NOT NULL
    GROUP BY numero, ano
)
WHERE n_old = 0 OR n_new = 0 OR changed != ''
