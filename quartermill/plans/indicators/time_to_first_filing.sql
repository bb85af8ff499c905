-- uses: contracted_projects
SELECT
    tecnologia_habilitadora,
    contract_year,
    count(*) AS project_count,
    count(wait) AS filed_count,
    count(*) FILTER (wait <= 365) AS within_year_count,
    avg(wait) AS mean_days,
    median(wait) AS median_days
FROM (
    SELECT *, (
        SELECT min(data_pedido) FROM pedidos_pi f
        WHERE f.codigo_projeto = p.codigo_projeto AND data_pedido BETWEEN p.contracted AND DATE '2024-09-30'
    ) - contracted AS wait
    FROM contracted_projects p
)
GROUP BY ALL
