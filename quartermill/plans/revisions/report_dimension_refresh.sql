-- uses: project_report_on_arrivals_99991231, project_report_on_merged_inputs_on_arrivals_99991231
-- Companies and places never decide whether a project is reported, so none is added or removed.
WITH compared AS (
    SELECT
        1 AS refresh_no,
        proj_01_cod_projeto AS codigo_projeto,
        'changed' AS change_kind,
        array_to_string(
            [name FOR name IN json_keys(n.cells) IF (o.cells ->> name) IS DISTINCT FROM (n.cells ->> name)], '; '
        ) AS changed_columns,
        o.proj_15_val_total AS value_old,
        n.proj_15_val_total AS value_new,
        o.proj_17_pedidos_pi AS filings_old,
        n.proj_17_pedidos_pi AS filings_new
    FROM (SELECT *, to_json(r) AS cells FROM project_report_on_arrivals_99991231 r) o
    JOIN (SELECT *, to_json(r) AS cells FROM project_report_on_merged_inputs_on_arrivals_99991231 r) n
    USING (proj_01_cod_projeto)
)
FROM compared
WHERE changed_columns != ''
