-- uses: previous_project_report_on_arrivals_20240806, project_report_on_arrivals_20241106
WITH compared AS (
    SELECT
        o.dt_ref IS NOT NULL AS in_old,
        n.dt_ref IS NOT NULL AS in_new,
        o.proj_02_nome_ict AS old_unit,
        n.proj_02_nome_ict AS new_unit,
        coalesce(o.proj_16_val_aporte, 0) AS old_funding,
        coalesce(n.proj_16_val_aporte, 0) AS new_funding,
        n.proj_10_dt_contrato >= DATE '2024-07-01' AS recent,
        in_old AND in_new AND old_unit IS DISTINCT FROM new_unit AS moved
    FROM previous_project_report_on_arrivals_20240806 o
    FULL JOIN project_report_on_arrivals_20241106 n USING (proj_01_cod_projeto)
), entries AS (
    SELECT
        old_unit AS unidade,
        old_funding AS opening,
        if(moved, old_funding, 0) AS moved_out,
        if(in_new, 0, old_funding) AS dropped
    FROM compared WHERE in_old
    UNION ALL BY NAME
    SELECT
        new_unit AS unidade,
        if(NOT in_old AND recent, new_funding, 0) AS contracted,
        if(NOT in_old AND NOT recent, new_funding, 0) AS late,
        if(in_old, new_funding - old_funding, 0) AS revalued,
        if(moved, old_funding, 0) AS moved_in,
        new_funding AS closing
    FROM compared WHERE in_new
)
SELECT unidade, coalesce(sum(COLUMNS(* EXCLUDE unidade)), 0)::DECIMAL(28, 2)
FROM (SELECT unidade, opening, contracted, late, revalued, moved_in, moved_out, dropped, closing FROM entries)
GROUP BY unidade
