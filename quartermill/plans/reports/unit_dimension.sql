-- uses: folded_names, official_places
WITH cleaned AS (
    SELECT u.* REPLACE (
        CASE WHEN regexp_matches(f.folded, 'BARRA DA TIJUCA|BOTAFOGO') THEN 'RIO DE JANEIRO' ELSE f.folded END AS municipio
    )
    FROM info_unidades u
    LEFT JOIN folded_names f ON f.name = u.municipio
)
SELECT
    u.linha AS unidade_linha, m.linha AS municipio_linha,
    u.unidade, u.tipo_instituicao, u.municipio, u.uf, m.no_municipio, m.cod_municipio, m.cod_uf
FROM cleaned u
LEFT JOIN official_places m ON m.no_municipio IS NOT DISTINCT FROM u.municipio AND m.sg_uf IS NOT DISTINCT FROM u.uf
