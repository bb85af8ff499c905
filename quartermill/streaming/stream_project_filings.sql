-- uses: dated_portfolio
SELECT
    p.linha AS portfolio_linha,
    f.linha AS pedido_linha,
    codigo_projeto,
    p.unidade,
    contracted AS data_contrato,
    data_pedido,
    (data_pedido - contracted)::INTEGER AS days_after
FROM dated_portfolio p JOIN pedidos_pi f USING (codigo_projeto)
WHERE days_after BETWEEN 0 AND 365
