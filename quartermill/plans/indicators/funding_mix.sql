-- uses: contracted_projects
WITH payments AS (
    SELECT
        unidade, contract_year, valor_total,
        unnest(['fomento', 'empresa', 'unidade', 'parceiro']) AS payer,
        unnest([valor_fomento, valor_empresa, valor_unidade, valor_parceiro]) AS paid
    FROM contracted_projects
    WHERE unidade IS NOT NULL
)
SELECT
    unidade,
    contract_year,
    payer,
    coalesce(sum(paid) FILTER (valor_total IS NOT NULL), 0)::DECIMAL(28, 2) AS amount,
    amount::DOUBLE / nullif(sum(valor_total), 0)::DOUBLE AS amount_share,
    count(valor_total) AS complete_projects,
    count(*) - count(valor_total) AS incomplete_projects
FROM payments
GROUP BY unidade, contract_year, payer
