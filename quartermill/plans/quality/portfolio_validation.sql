-- uses: dated_portfolio
SELECT *
FROM (
    SELECT
        linha,
        unnest([
            CASE WHEN codigo_projeto IS NULL THEN 'missing_code' END,
            CASE WHEN linha > (SELECT min(linha) FROM portfolio o WHERE o.codigo_projeto = p.codigo_projeto)
                THEN 'repeated_code' END,
            CASE WHEN NOT EXISTS (FROM info_unidades u WHERE u.unidade = p.unidade) THEN 'unknown_unit' END,
            CASE WHEN contracted IS NULL THEN 'bad_contract_date' END,
            CASE WHEN data_termino IS NOT NULL AND ended IS NULL THEN 'bad_end_date' END,
            CASE WHEN ended < contracted THEN 'ends_before_start' END,
            CASE WHEN valor_total IS NULL THEN 'missing_amount' END,
            CASE WHEN valor_fomento < 0 OR valor_empresa < 0 OR valor_unidade < 0 OR valor_parceiro < 0
                THEN 'negative_amount' END
        ]) AS rule_name,
        codigo_projeto
    FROM dated_portfolio p
)
WHERE rule_name IS NOT NULL
