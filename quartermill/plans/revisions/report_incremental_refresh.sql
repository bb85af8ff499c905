-- uses: project_report_on_arrivals_20241106, project_report_on_arrivals_20250101, project_report_on_arrivals_99991231
WITH editions AS (
    SELECT 0 AS edition, * FROM project_report_on_arrivals_20241106
    UNION ALL SELECT 1, * FROM project_report_on_arrivals_20250101
    UNION ALL SELECT 2, * FROM project_report_on_arrivals_99991231
), described AS (
    SELECT edition, proj_01_cod_projeto AS codigo_projeto, proj_15_val_total, proj_17_pedidos_pi, to_json(editions) AS cells
    FROM editions
), compared AS (
    SELECT
        refresh_no::INTEGER AS refresh_no,
        codigo_projeto,
        CASE WHEN o.cells IS NULL THEN 'added' WHEN n.cells IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
        CASE WHEN o.cells IS NOT NULL AND n.cells IS NOT NULL THEN array_to_string(
            [name FOR name IN json_keys(n.cells)[2:] IF (o.cells ->> name) IS DISTINCT FROM (n.cells ->> name)], '; '
        ) END AS changed_columns,
        o.proj_15_val_total AS value_old,
        n.proj_15_val_total AS value_new,
        o.proj_17_pedidos_pi AS filings_old,
        n.proj_17_pedidos_pi AS filings_new
    FROM (SELECT edition + 1 AS refresh_no, * FROM described WHERE edition < 2) o
    FULL JOIN (SELECT edition AS refresh_no, * FROM described WHERE edition > 0) n USING (refresh_no, codigo_projeto)
)
FROM compared
WHERE changed_columns IS DISTINCT FROM ''
