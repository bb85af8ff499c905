-- uses: project_report
WITH amounts AS (
    SELECT
        amount,
        'R$ ' || if(amount < 0, '-', '') || format('{:,}', trunc(abs(amount))::BIGINT) || right(amount::VARCHAR, 3) AS shown
    FROM (SELECT proj_15_val_total AS amount FROM project_report UNION SELECT proj_16_val_aporte FROM project_report)
)
SELECT
    row_number() OVER (ORDER BY proj_01_cod_projeto) AS row_no,
    proj_01_cod_projeto AS cod_projeto,
    proj_02_nome_ict AS nome_ict,
    proj_09_titulo_projeto AS titulo,
    strftime(proj_10_dt_contrato, '%d/%m/%Y') AS dt_contrato,
    strftime(proj_11_dt_final, '%d/%m/%Y') AS dt_final,
    whole.shown AS val_total,
    funded.shown AS val_aporte
FROM project_report
LEFT JOIN amounts whole ON whole.amount = proj_15_val_total
LEFT JOIN amounts funded ON funded.amount = proj_16_val_aporte
