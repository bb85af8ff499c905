-- uses: contracted_projects, links, companies
WITH entries AS (
    SELECT codigo_projeto, cnpj, valor_fomento, left(cnae_subclasse, 2) AS divisao, porte
    FROM contracted_projects JOIN links USING (codigo_projeto) LEFT JOIN companies USING (cnpj)
)
SELECT
    ['division_size', 'division', 'size', 'total'][grouping(divisao, porte) + 1] AS breakdown,
    divisao,
    porte,
    count(DISTINCT cnpj) AS company_count,
    count(DISTINCT codigo_projeto) AS project_count,
    coalesce(
        list_sum([p.amount FOR p IN list(DISTINCT {code: codigo_projeto, amount: valor_fomento})]), 0
    )::DECIMAL(28, 2) AS funding
FROM entries
GROUP BY CUBE (divisao, porte)
HAVING count(*) > 0
