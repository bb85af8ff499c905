-- A frame: the statement as it would be on the rows and winning revisions that arrived before the day.
WITH arrived_winners AS MATERIALIZED (
    FROM portfolio_revisoes
    WHERE codigo_projeto IS NOT NULL AND recebido_em < TIMESTAMPTZ '$day 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY codigo_projeto ORDER BY revisado_em DESC NULLS LAST, revisao_id DESC) = 1
), arrived_portfolio AS MATERIALIZED (
    FROM portfolio ANTI JOIN arrived_winners USING (codigo_projeto)
    WHERE coalesce(registrado_em < TIMESTAMPTZ '$day 00:00:00+00', true)
    UNION ALL BY NAME
    SELECT 0 AS linha, * EXCLUDE (revisao_id, revisado_em, recebido_em) FROM arrived_winners
), arrived_links AS MATERIALIZED (
    FROM projetos_empresas WHERE coalesce(registrado_em < TIMESTAMPTZ '$day 00:00:00+00', true)
), arrived_filings AS MATERIALIZED (
    FROM pedidos_pi WHERE coalesce(registrado_em < TIMESTAMPTZ '$day 00:00:00+00', true)
)
FROM (
    WITH portfolio AS (FROM arrived_portfolio),
        projetos_empresas AS (FROM arrived_links),
        pedidos_pi AS (FROM arrived_filings)
    FROM (
$statement
    )
)
