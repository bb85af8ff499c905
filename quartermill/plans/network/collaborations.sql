-- uses: projects, links
SELECT cnpj, unidade, count(*) AS weight
FROM projects JOIN links USING (codigo_projeto)
WHERE unidade IS NOT NULL
GROUP BY ALL
