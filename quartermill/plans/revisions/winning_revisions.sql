SELECT * EXCLUDE (revisao_id, revisado_em, recebido_em), revisao_id, revisado_em
FROM portfolio_revisoes
WHERE codigo_projeto IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigo_projeto ORDER BY revisado_em DESC NULLS LAST, revisao_id DESC) = 1
