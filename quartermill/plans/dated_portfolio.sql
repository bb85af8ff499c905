-- Portfolio rows with their two date texts parsed.
SELECT
    *,
    CASE WHEN regexp_full_match(data_contrato, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND data_contrato NOT LIKE '%0000'
        THEN try_strptime(data_contrato, '%d/%m/%Y')::DATE END AS contracted,
    CASE WHEN regexp_full_match(data_termino, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND data_termino NOT LIKE '%0000'
        THEN try_strptime(data_termino, '%d/%m/%Y')::DATE END AS ended,
    valor_fomento::DECIMAL(25, 2) + valor_empresa + valor_unidade + valor_parceiro AS valor_total
FROM portfolio
