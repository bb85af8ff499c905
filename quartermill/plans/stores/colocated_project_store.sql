-- uses: projects
WITH codes AS (
    SELECT codigo_projeto FROM portfolio
    UNION SELECT codigo_projeto FROM projetos_empresas
    UNION SELECT codigo_projeto FROM pedidos_pi
)
SELECT
    c.codigo_projeto,
    p.unidade,
    p.contracted AS data_contrato,
    p.valor_fomento,
    (SELECT count(*) FROM portfolio r WHERE r.codigo_projeto = c.codigo_projeto) AS portfolio_rows,
    (SELECT count(*) FROM projetos_empresas l WHERE l.codigo_projeto = c.codigo_projeto) AS link_rows,
    (SELECT count(DISTINCT cnpj) FROM projetos_empresas l WHERE l.codigo_projeto = c.codigo_projeto) AS company_count,
    (SELECT count(*) FROM pedidos_pi f WHERE f.codigo_projeto = c.codigo_projeto) AS filing_rows,
    (SELECT max(data_pedido) FROM pedidos_pi f WHERE f.codigo_projeto = c.codigo_projeto) AS last_filing
FROM codes c
LEFT JOIN projects p USING (codigo_projeto)
WHERE c.codigo_projeto IS NOT NULL
