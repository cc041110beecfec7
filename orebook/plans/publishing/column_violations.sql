WITH cells AS (
    SELECT 'processos' AS table_name, numero, ano, unnest([
        {column_name: 'numero', value: numero, width: 6, required: true},
        {column_name: 'ano', value: ano, width: 4, required: true},
        {column_name: 'nome', value: nome, width: 150, required: true},
        {column_name: 'subs', value: subs, width: 50, required: false},
        {column_name: 'uso', value: uso, width: 50, required: false},
        {column_name: 'cod_ult', value: cod_ult, width: 4, required: false},
        {column_name: 'desc_ult', value: desc_ult, width: 100, required: false}
    ], recursive := true)
    FROM db_processos
    UNION ALL
    SELECT 'fases', numero, ano, unnest([
        {column_name: 'numero', value: numero, width: 6, required: true},
        {column_name: 'ano', value: ano, width: 4, required: true},
        {column_name: 'mes', value: mes, width: 2, required: false},
        {column_name: 'dia', value: dia, width: 2, required: false},
        {column_name: 'fase', value: fase, width: 50, required: true},
        {column_name: 'estado', value: estado, width: 2, required: true}
    ], recursive := true)
    FROM db_fases
)
SELECT
    table_name, numero, ano, column_name,
    if(value IS NULL, 'null', 'too_long') AS problem,
    length(value)::INT AS n_chars
FROM cells
WHERE value IS NULL AND required OR length(value) > width
