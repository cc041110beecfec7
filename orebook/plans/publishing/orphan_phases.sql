SELECT * FROM db_fases ANTI JOIN db_processos USING (numero, ano)
WHERE numero IS NOT NULL AND ano IS NOT NULL
