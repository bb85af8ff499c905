-- uses: projects
SELECT
    unidade,
    month_end,
    count(*) AS active_projects,
    coalesce(sum(valor_fomento), 0)::DECIMAL(28, 2) AS active_funding,
    count(*) FILTER (ended - month_end <= 90) AS ending_soon
FROM projects
JOIN (
    SELECT last_day(opens) AS month_end
    FROM generate_series(DATE '2015-01-01', DATE '2024-09-30', INTERVAL 1 MONTH) days (opens)
) ON month_end BETWEEN contracted AND ended
WHERE unidade IS NOT NULL
GROUP BY ALL
