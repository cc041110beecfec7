-- uses: release_entries
SELECT uf, b.released_at, numero, ano, a.nome AS from_nome, b.nome AS to_nome, b.area_ha
FROM release_entries AS a JOIN release_entries AS b USING (uf, numero, ano)
WHERE b.release_no = a.release_no + 1 AND a.nome != '' AND b.nome != '' AND a.nome != b.nome
