-- uses: folded_names
-- A frame: the statement as it would be on companies and official places that have one row per key.
WITH merged_companies AS MATERIALIZED (
    SELECT arg_min(COLUMNS(*), linha) FROM informacoes_empresas WHERE cnpj IS NOT NULL GROUP BY cnpj
), merged_places AS MATERIALIZED (
    SELECT arg_min(COLUMNS(m.*), m.linha)
    FROM municipios m JOIN folded_names f ON f.name = m.no_municipio
    WHERE m.sg_uf IS NOT NULL
    GROUP BY f.folded, m.sg_uf
)
FROM (
    WITH informacoes_empresas AS (FROM merged_companies), municipios AS (FROM merged_places)
    FROM (
$statement
    )
)
