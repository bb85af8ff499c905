-- uses: projects
WITH edits AS (
    SELECT *, make_timestamp(epoch_us(revisado_em)) AS edited
    FROM portfolio_revisoes
    WHERE revisado_em IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codigo_projeto, revisado_em ORDER BY revisao_id DESC) = 1
)
SELECT
    f.linha,
    f.codigo_projeto,
    f.data_pedido,
    r.revisao_id,
    if(r.revisao_id IS NULL, p.unidade, r.unidade) AS project_unit,
    if(r.revisao_id IS NULL, p.valor_fomento, r.valor_fomento) AS valor_fomento,
    project_unit = f.unidade AS same_unit
FROM pedidos_pi f
ASOF LEFT JOIN edits r ON r.codigo_projeto = f.codigo_projeto AND (f.data_pedido + 1)::TIMESTAMP > r.edited
LEFT JOIN projects p ON p.codigo_projeto = if(f.data_pedido IS NULL, NULL, f.codigo_projeto)
