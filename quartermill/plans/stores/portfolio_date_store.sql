-- uses: dated_portfolio
SELECT
    request,
    unidade,
    count(*) AS row_count,
    count(DISTINCT codigo_projeto) AS project_count,
    coalesce(sum(valor_fomento), 0)::DECIMAL(28, 2) AS funding,
    min(contracted) AS first_contract,
    max(contracted) AS last_contract
FROM dated_portfolio, (VALUES ('quarter'), ('to_date'), ('last_year'), ('undated')) requests (request)
WHERE CASE request
    WHEN 'quarter' THEN contracted BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'
    WHEN 'to_date' THEN contracted <= DATE '2024-09-30'
    WHEN 'last_year' THEN contracted > DATE '2024-11-05' - INTERVAL 1 YEAR AND contracted <= DATE '2024-11-05'
    ELSE contracted IS NULL
END
GROUP BY ALL
