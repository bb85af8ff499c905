-- uses: company_report
WITH held (load_no, recent, copies) AS (
    VALUES (1, false, 1), (2, false, 1), (2, true, 1), (3, false, 1), (3, true, 2), (4, true, 1), (5, NULL, 0),
        (6, false, 1), (6, true, 1)
)
SELECT
    load_no,
    coalesce(sum(copies) FILTER (emp_06_cod_proj IS NOT NULL), 0)::BIGINT AS row_count,
    27 AS column_count,
    count(DISTINCT emp_06_cod_proj) AS project_count,
    coalesce(sum(emp_20_val_total * copies), 0)::DECIMAL(28, 2) AS total_value
FROM held
LEFT JOIN company_report ON recent = (emp_15_dt_contrato >= DATE '2024-07-01')
GROUP BY load_no
