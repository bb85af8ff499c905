-- uses: contracted_projects, companies
SELECT
    contract_quarter AS dt_ref,
    count(*) AS project_count,
    count(*) FILTER (entries > 1) AS flagged_count,
    count(*) FILTER (firms > 1) AS cooperative_count,
    count(*) FILTER (large > 0 AND small > 0) AS mixed_size_count
FROM (
    SELECT
        codigo_projeto,
        contract_quarter,
        count(*) AS entries,
        count(DISTINCT cnpj) AS firms,
        count(*) FILTER (porte = 'Grande') AS large,
        count(*) FILTER (porte IN ('Micro', 'Pequena')) AS small
    FROM contracted_projects JOIN projetos_empresas USING (codigo_projeto) LEFT JOIN companies USING (cnpj)
    GROUP BY ALL
)
GROUP BY ALL
