-- uses: projects, winning_revisions
WITH old_values AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM projects)
    UNPIVOT INCLUDE NULLS (old_value FOR field_name IN (COLUMNS(* EXCLUDE (codigo_projeto))))
), new_values AS (
    FROM (SELECT revisao_id, COLUMNS(* EXCLUDE (revisao_id))::VARCHAR FROM winning_revisions)
    UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (COLUMNS(* EXCLUDE (codigo_projeto, revisao_id))))
)
SELECT codigo_projeto, field_name, old_value, new_value, revisao_id
FROM old_values JOIN new_values USING (codigo_projeto, field_name)
WHERE old_value IS DISTINCT FROM new_value
