-- uses: project_phases, valid_processos
SELECT * FROM project_phases SEMI JOIN valid_processos USING (numero, ano)
WHERE length(fase) <= 50 AND length(estado) <= 2
