-- uses: project_report
WITH entries AS (
    SELECT
        uf, cod_ibge, proj_02_nome_ict, proj_15_val_total, cnpj,
        proj_10_dt_contrato >= DATE '2024-07-01' AS recent,
        row_number() OVER (PARTITION BY codigo_projeto) = 1 AS once
    FROM project_report JOIN projetos_empresas ON codigo_projeto = proj_01_cod_projeto
)
SELECT
    CASE grouping(uf, cod_ibge) WHEN 0 THEN 'municipality' WHEN 1 THEN 'state' ELSE 'country' END AS geo_level,
    uf,
    cod_ibge,
    count(DISTINCT proj_02_nome_ict) AS unit_count,
    count(*) FILTER (once) AS projects_acum,
    count(*) FILTER (once AND recent) AS projects_trim,
    coalesce(sum(proj_15_val_total) FILTER (once), 0)::DECIMAL(28, 2) AS value_acum,
    coalesce(sum(proj_15_val_total) FILTER (once AND recent), 0)::DECIMAL(28, 2) AS value_trim,
    count(DISTINCT cnpj) AS companies_acum,
    count(DISTINCT cnpj) FILTER (recent) AS companies_trim
FROM entries
GROUP BY ROLLUP (uf, cod_ibge)
