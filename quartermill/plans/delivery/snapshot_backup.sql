-- uses: project_report, previous_project_report
SELECT
    snapshot_id,
    proj_02_nome_ict AS unidade,
    dt_ref,
    count(*) AS row_count,
    coalesce(sum(proj_15_val_total), 0)::DECIMAL(28, 2) AS total_value,
    sum(proj_17_pedidos_pi)::BIGINT AS filing_count
FROM (
    SELECT '2024.08.05_09h00m00s' AS snapshot_id, * FROM previous_project_report
    UNION ALL
    SELECT '2024.11.05_13h04m05s', * FROM project_report
)
GROUP BY ALL
