-- uses: folded_names, official_places
WITH cleaned AS (
    SELECT e.* REPLACE (
        CASE
            WHEN contains(f.folded, 'MOGI-GUACU') THEN 'MOGI GUACU'
            WHEN contains(f.folded, 'FORTALEZA DO TABOCAO') THEN 'TABOCAO'
            ELSE f.folded
        END AS municipio
    )
    FROM informacoes_empresas e
    LEFT JOIN folded_names f ON f.name = e.municipio
)
SELECT
    e.linha AS empresa_linha, m.linha AS municipio_linha, c.linha AS cnae_linha,
    e.cnpj, e.empresa, e.porte, e.municipio, e.uf, m.cod_municipio, m.cod_uf, e.cnae_subclasse, c.nome_subclasse
FROM cleaned e
LEFT JOIN official_places m ON m.no_municipio IS NOT DISTINCT FROM e.municipio AND m.sg_uf IS NOT DISTINCT FROM e.uf
LEFT JOIN cnae c ON c.subclasse2 IS NOT DISTINCT FROM e.cnae_subclasse
