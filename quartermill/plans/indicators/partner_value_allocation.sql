-- uses: contracted_projects
WITH partners AS (
    SELECT
        codigo_projeto,
        cnpj,
        (row_number() OVER (PARTITION BY codigo_projeto ORDER BY min(linha)))::INTEGER AS partner_no,
        count(*) OVER (PARTITION BY codigo_projeto) AS partner_count
    FROM projetos_empresas
    WHERE cnpj IS NOT NULL
    GROUP BY codigo_projeto, cnpj
), funded AS (
    SELECT codigo_projeto, (valor_fomento::DECIMAL(28, 2) * 100)::BIGINT AS cents FROM contracted_projects
)
SELECT
    partners.*,
    (sign(cents) * ((abs(cents) + partner_count - partner_no) // partner_count) * 0.01)::DECIMAL(18, 2) AS allocated
FROM partners JOIN funded USING (codigo_projeto)
