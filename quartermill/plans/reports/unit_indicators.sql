-- uses: project_report
WITH reported AS (
    SELECT *, proj_10_dt_contrato >= DATE '2024-07-01' AS recent FROM project_report WHERE proj_02_nome_ict IS NOT NULL
), partners AS (
    SELECT proj_02_nome_ict, count(DISTINCT cnpj) AS to_date, count(DISTINCT cnpj) FILTER (recent) AS in_quarter
    FROM reported JOIN projetos_empresas ON codigo_projeto = proj_01_cod_projeto
    GROUP BY ALL
), filings AS (
    SELECT unidade, count(*) AS to_date, count(*) FILTER (data_pedido >= DATE '2024-07-01') AS in_quarter
    FROM pedidos_pi
    WHERE data_pedido <= DATE '2024-09-30'
    GROUP BY ALL
)
SELECT
    dt_ref,
    dt_geracao,
    arg_min(cod_ibge, proj_01_cod_projeto) AS cod_ibge,
    arg_min(nome, proj_01_cod_projeto) AS nome,
    arg_min(uf, proj_01_cod_projeto) AS uf,
    proj_02_nome_ict AS ind_01_nome_ict,
    arg_min(proj_03_tipo_ict, proj_01_cod_projeto) AS ind_02_tipo_ict,
    count(*) AS ind_03_proj_contrat_acum,
    count(*) FILTER (recent) AS ind_04_proj_contrat_trim,
    coalesce(sum(proj_15_val_total), 0)::DECIMAL(28, 2) AS ind_05_valor_proj_acum,
    coalesce(sum(proj_15_val_total) FILTER (recent), 0)::DECIMAL(28, 2) AS ind_06_valor_proj_trim,
    coalesce(sum(proj_16_val_aporte), 0)::DECIMAL(28, 2) AS ind_07_valor_aporte_acum,
    coalesce(sum(proj_16_val_aporte) FILTER (recent), 0)::DECIMAL(28, 2) AS ind_08_valor_aporte_trim,
    max(partners.to_date) AS ind_09_emp_contrat_acum,
    max(partners.in_quarter) AS ind_10_emp_contrat_trim,
    coalesce(max(filings.to_date), 0) AS ind_11_prop_intelec_acum,
    coalesce(max(filings.in_quarter), 0) AS ind_12_prop_intelec_trim
FROM reported
JOIN partners USING (proj_02_nome_ict)
LEFT JOIN filings ON filings.unidade = proj_02_nome_ict
GROUP BY dt_ref, dt_geracao, proj_02_nome_ict
