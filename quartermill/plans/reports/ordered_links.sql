-- uses: dated_portfolio, company_dimension, unit_dimension
-- The wide link table, with each row's place in link order and the parsed values that the reports need.
SELECT
    l.linha AS link_linha, p.linha AS portfolio_linha, c.empresa_linha, u.unidade_linha,
    l.codigo_projeto, p.unidade, p.data_contrato, p.data_termino, p.titulo_publico, p.area_aplicacao,
    p.tecnologia_habilitadora, p.missoes, p.valor_fomento, p.valor_empresa, p.valor_unidade, p.valor_parceiro,
    l.cnpj, c.empresa, c.porte, c.cnae_subclasse, c.nome_subclasse,
    c.municipio AS empresa_municipio, c.cod_municipio AS empresa_cod_municipio, c.cod_uf AS empresa_cod_uf,
    u.tipo_instituicao,
    u.no_municipio AS unidade_municipio, u.cod_municipio AS unidade_cod_municipio, u.cod_uf AS unidade_cod_uf,
    p.contracted, p.ended, p.valor_total,
    row_number() OVER (
        ORDER BY l.linha, p.linha, c.empresa_linha, c.municipio_linha, c.cnae_linha, u.unidade_linha, u.municipio_linha
    ) AS link_order
FROM projetos_empresas l
LEFT JOIN dated_portfolio p ON p.codigo_projeto IS NOT DISTINCT FROM l.codigo_projeto
LEFT JOIN company_dimension c ON c.cnpj IS NOT DISTINCT FROM l.cnpj
LEFT JOIN unit_dimension u ON u.unidade IS NOT DISTINCT FROM p.unidade
