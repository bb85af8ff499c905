-- uses: project_report, unit_indicators, company_report
SELECT
    ind_01_nome_ict AS unidade,
    project_count,
    company_rows,
    ind_05_valor_proj_acum AS project_value,
    company_value,
    (company_value - ind_05_valor_proj_acum)::DECIMAL(28, 2) AS value_overcount,
    ind_11_prop_intelec_acum AS unit_filings,
    project_filings,
    ind_11_prop_intelec_acum - project_filings AS filing_gap
FROM unit_indicators
JOIN (
    SELECT proj_02_nome_ict, count(*) AS project_count, sum(proj_17_pedidos_pi)::BIGINT AS project_filings
    FROM project_report GROUP BY ALL
) ON proj_02_nome_ict = ind_01_nome_ict
JOIN (
    SELECT
        emp_10_nome_ict, count(*) AS company_rows, coalesce(sum(emp_20_val_total), 0)::DECIMAL(28, 2) AS company_value
    FROM company_report GROUP BY ALL
) ON emp_10_nome_ict = ind_01_nome_ict
