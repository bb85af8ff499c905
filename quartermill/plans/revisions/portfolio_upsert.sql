-- uses: projects, winning_revisions
SELECT * FROM winning_revisions
UNION ALL BY NAME
SELECT * EXCLUDE (linha, registrado_em, contracted, ended, valor_total)
FROM projects ANTI JOIN winning_revisions USING (codigo_projeto)
