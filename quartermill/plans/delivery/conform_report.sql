-- uses: dated_portfolio
SELECT
    codigo_projeto AS cod_projeto,
    missoes AS linha,
    p.linha::VARCHAR AS registro,
    unidade AS nome_ict,
    contracted AS dt_contrato,
    ended AS dt_final,
    valor_fomento AS val_aporte
FROM dated_portfolio p
