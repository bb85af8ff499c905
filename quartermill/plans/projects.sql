-- uses: dated_portfolio
SELECT *
FROM dated_portfolio
WHERE codigo_projeto IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigo_projeto ORDER BY linha) = 1
