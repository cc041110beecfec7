-- uses: summarize_processes
SELECT * FROM summarize_processes
WHERE length(numero) <= 6 AND length(ano) <= 4 AND length(nome) <= 150
    AND (length(subs) > 50 OR length(uso) > 50 OR length(cod_ult) > 4 OR length(desc_ult) > 100)
        IS NOT TRUE
