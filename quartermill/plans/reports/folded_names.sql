-- Every place name of the inputs with its folded form.
SELECT
    name,
    upper(strip_accents(
        name.replace('ß', 'ss').replace('œ', 'oe').replace('Œ', 'OE').replace('º', 'o').replace('’', '''')
    )) AS folded
FROM (
    SELECT municipio AS name FROM informacoes_empresas
    UNION SELECT municipio FROM info_unidades
    UNION SELECT no_municipio FROM municipios
)
