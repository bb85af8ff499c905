-- uses: project_report
SELECT
    uf,
    file_no,
    count(*) AS row_count,
    min(proj_01_cod_projeto) AS first_code,
    max(proj_01_cod_projeto) AS last_code,
    coalesce(sum(proj_15_val_total), 0)::DECIMAL(28, 2) AS total_value
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY uf ORDER BY proj_01_cod_projeto) + 9999) // 10000)::INTEGER AS file_no
    FROM project_report
    WHERE coalesce(length(COLUMNS(*)::VARCHAR), 0) <= 32767
)
GROUP BY ALL
