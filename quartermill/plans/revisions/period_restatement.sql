-- uses: dated_portfolio
WITH editions (edition, entered_before) AS (
    VALUES ('old', TIMESTAMPTZ '2024-11-06 00:00:00+00'), ('new', TIMESTAMPTZ 'infinity')
), known_links AS (
    FROM editions, projetos_empresas WHERE coalesce(registrado_em < entered_before, true)
), reported AS (
    SELECT edition, codigo_projeto, arg_min(unidade, linha) AS unidade, arg_min(valor_total, linha) AS amount
    FROM (FROM editions, dated_portfolio) SEMI JOIN known_links USING (edition, codigo_projeto)
    WHERE coalesce(registrado_em < entered_before, true) AND contracted <= DATE '2024-09-30'
    GROUP BY ALL
), partners AS (
    SELECT edition, unidade, count(DISTINCT cnpj) AS firms
    FROM reported JOIN known_links USING (edition, codigo_projeto)
    GROUP BY ALL
), filed AS (
    SELECT edition, unidade, count(*) AS filings
    FROM editions, pedidos_pi
    WHERE coalesce(registrado_em < entered_before, true) AND data_pedido <= DATE '2024-09-30'
    GROUP BY ALL
), measures AS (
    SELECT edition, unidade, count(*) AS contracts, sum(amount) AS amount, firms, filings
    FROM reported JOIN partners USING (edition, unidade) LEFT JOIN filed USING (edition, unidade)
    GROUP BY ALL
)
SELECT
    unidade,
    CASE WHEN o.edition IS NULL THEN 'added' WHEN n.edition IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    coalesce(o.contracts, 0) AS projects_old,
    coalesce(n.contracts, 0) AS projects_new,
    coalesce(o.amount, 0)::DECIMAL(28, 2) AS value_old,
    coalesce(n.amount, 0)::DECIMAL(28, 2) AS value_new,
    coalesce(o.firms, 0) AS companies_old,
    coalesce(n.firms, 0) AS companies_new,
    coalesce(o.filings, 0) AS filings_old,
    coalesce(n.filings, 0) AS filings_new
FROM (FROM measures WHERE edition = 'old') o
FULL JOIN (FROM measures WHERE edition = 'new') n USING (unidade)
WHERE (projects_old, value_old, companies_old, filings_old) <> (projects_new, value_new, companies_new, filings_new)
