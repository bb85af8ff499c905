-- uses: projects
WITH states AS (
    SELECT codigo_projeto, unidade, data_termino, valor_fomento, revisado_em AS valid_from
    FROM portfolio_revisoes
    WHERE codigo_projeto IS NOT NULL AND revisado_em IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codigo_projeto, revisado_em ORDER BY revisao_id DESC) = 1
    UNION ALL
    SELECT codigo_projeto, unidade, data_termino, valor_fomento, NULL FROM projects
), openings AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY codigo_projeto ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1
        OR unidade IS DISTINCT FROM lag(unidade) OVER w
        OR data_termino IS DISTINCT FROM lag(data_termino) OVER w
        OR valor_fomento IS DISTINCT FROM lag(valor_fomento) OVER w
)
SELECT
    codigo_projeto,
    (row_number() OVER v)::INTEGER AS version_no,
    unidade,
    data_termino,
    valor_fomento,
    valid_from,
    lead(valid_from) OVER v AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW v AS (PARTITION BY codigo_projeto ORDER BY valid_from NULLS FIRST)
