-- uses: folded_names
SELECT m.* REPLACE (f.folded AS no_municipio)
FROM municipios m
LEFT JOIN folded_names f ON f.name = m.no_municipio
