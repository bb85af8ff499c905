SELECT
    unidade,
    strftime(closes, '%Y%m') AS dt_ref,
    count(*) AS filing_count,
    count(*) FILTER (make_timestamp(epoch_us(registrado_em))::DATE > closes + 36) AS late_count,
    max(data_pedido) AS last_filing
FROM (SELECT *, (date_trunc('quarter', data_pedido) + INTERVAL 3 MONTH)::DATE - 1 AS closes FROM pedidos_pi)
WHERE unidade IS NOT NULL AND data_pedido IS NOT NULL
GROUP BY ALL
