-- uses: project_report, unit_indicators, company_report
SELECT
    report,
    unnest(['table', 'snapshot', 'published']) AS destination,
    row_count,
    column_count,
    coalesce(amount, 0)::DECIMAL(28, 2) AS total_value
FROM (
    SELECT 'project_report', count(*), 22, sum(proj_15_val_total) FROM project_report
    UNION ALL SELECT 'unit_indicators', count(*), 17, sum(ind_05_valor_proj_acum) FROM unit_indicators
    UNION ALL SELECT 'company_report', count(*), 27, sum(emp_20_val_total) FROM company_report
) totals (report, row_count, column_count, amount)
