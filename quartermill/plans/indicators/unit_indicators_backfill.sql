-- uses: project_report
WITH quarters AS (
    SELECT opens::DATE AS opens, (opens + INTERVAL 3 MONTH)::DATE - 1 AS closes
    FROM generate_series(DATE '2015-01-01', DATE '2024-09-30', INTERVAL 3 MONTH) days (opens)
), to_date AS (
    SELECT *, proj_02_nome_ict AS unidade, proj_10_dt_contrato >= opens AS recent
    FROM quarters JOIN project_report ON proj_10_dt_contrato <= closes
), partners AS (
    SELECT closes, unidade, count(DISTINCT cnpj) AS acum, count(DISTINCT cnpj) FILTER (recent) AS trim
    FROM to_date JOIN projetos_empresas ON codigo_projeto = proj_01_cod_projeto
    GROUP BY ALL
), filings AS (
    SELECT closes, unidade, count(*) AS acum, count(*) FILTER (data_pedido >= opens) AS trim
    FROM quarters JOIN pedidos_pi ON data_pedido <= closes
    GROUP BY ALL
)
SELECT
    strftime(closes, '%Y%m') AS dt_ref,
    unidade AS ind_01_nome_ict,
    count(*) AS ind_03_proj_contrat_acum,
    count(*) FILTER (recent) AS ind_04_proj_contrat_trim,
    coalesce(sum(proj_15_val_total), 0)::DECIMAL(28, 2) AS ind_05_valor_proj_acum,
    coalesce(sum(proj_15_val_total) FILTER (recent), 0)::DECIMAL(28, 2) AS ind_06_valor_proj_trim,
    coalesce(sum(proj_16_val_aporte), 0)::DECIMAL(28, 2) AS ind_07_valor_aporte_acum,
    coalesce(sum(proj_16_val_aporte) FILTER (recent), 0)::DECIMAL(28, 2) AS ind_08_valor_aporte_trim,
    max(partners.acum) AS ind_09_emp_contrat_acum,
    max(partners.trim) AS ind_10_emp_contrat_trim,
    coalesce(max(filings.acum), 0) AS ind_11_prop_intelec_acum,
    coalesce(max(filings.trim), 0) AS ind_12_prop_intelec_trim
FROM to_date JOIN partners USING (closes, unidade) LEFT JOIN filings USING (closes, unidade)
GROUP BY closes, unidade
