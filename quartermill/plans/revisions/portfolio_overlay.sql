SELECT *
FROM (
    SELECT 'base' AS source_label, linha AS source_row, * EXCLUDE (linha, registrado_em) FROM portfolio
    UNION ALL
    SELECT strftime(make_timestamp(epoch_us(recebido_em)), '%Y-%m'), * EXCLUDE (revisado_em, recebido_em)
    FROM portfolio_revisoes
)
WHERE codigo_projeto IS NOT NULL
QUALIFY rank() OVER (PARTITION BY codigo_projeto ORDER BY source_label = 'base', source_label DESC) = 1
