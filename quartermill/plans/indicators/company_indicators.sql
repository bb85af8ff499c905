-- uses: contracted_projects, links, companies
WITH described AS (
    SELECT
        *,
        (SELECT count(*) FROM links l WHERE l.codigo_projeto = p.codigo_projeto) AS partners,
        (
            SELECT count(*) FROM pedidos_pi f
            WHERE f.codigo_projeto = p.codigo_projeto AND data_pedido <= DATE '2024-09-30'
        ) AS filings
    FROM contracted_projects p
)
SELECT
    cnpj,
    empresa,
    count(*) AS projects_acum,
    count(*) FILTER (contracted >= DATE '2024-07-01') AS projects_trim,
    count(*) FILTER (partners > 1) AS shared_projects,
    count(DISTINCT unidade) AS unit_count,
    min(contracted) AS first_contract,
    max(contracted) AS last_contract,
    coalesce(sum(valor_fomento), 0)::DECIMAL(28, 2) AS funding,
    sum(filings)::BIGINT AS filing_count
FROM described JOIN links USING (codigo_projeto) LEFT JOIN companies USING (cnpj)
GROUP BY ALL
