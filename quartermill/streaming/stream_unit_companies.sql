-- uses: contracted_projects
WITH entries AS (
    SELECT *, contracted >= DATE '2024-07-01' AS recent, row_number() OVER (PARTITION BY codigo_projeto) = 1 AS once
    FROM contracted_projects JOIN (SELECT codigo_projeto, cnpj FROM projetos_empresas) USING (codigo_projeto)
    WHERE unidade IS NOT NULL
)
SELECT
    unidade,
    count(*) FILTER (once) AS projects_acum,
    count(*) FILTER (once AND recent) AS projects_trim,
    coalesce(sum(valor_fomento) FILTER (once), 0)::DECIMAL(28, 2) AS funding_acum,
    coalesce(sum(valor_fomento) FILTER (once AND recent), 0)::DECIMAL(28, 2) AS funding_trim,
    count(DISTINCT cnpj) AS companies_acum,
    count(DISTINCT cnpj) FILTER (recent) AS companies_trim
FROM entries
GROUP BY ALL
