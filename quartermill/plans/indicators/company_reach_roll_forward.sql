-- uses: dated_portfolio
WITH contracts AS (
    SELECT codigo_projeto, arg_min(unidade, linha) AS unidade, arg_min(contracted, linha) AS contracted
    FROM dated_portfolio
    WHERE contracted <= DATE '2024-09-30'
    GROUP BY ALL
), quarters AS (
    SELECT last_day(DATE '2024-09-30' - to_months(3 * back::INTEGER)) AS ended FROM range(3) steps (back)
), seen AS (
    SELECT ended, unidade, cnpj, date_diff('quarter', contracted, ended) AS age
    FROM quarters, contracts JOIN projetos_empresas USING (codigo_projeto)
    WHERE cnpj IS NOT NULL AND contracted <= ended
), members AS (
    SELECT ended, 'unit' AS level, unidade, cnpj, min(age) AS newest, max(age) AS oldest
    FROM seen WHERE unidade IS NOT NULL GROUP BY ALL
    UNION ALL SELECT ended, 'all', NULL, cnpj, min(age), max(age) FROM seen GROUP BY ended, cnpj
    UNION ALL SELECT ended, 'all', NULL, NULL, NULL, NULL FROM quarters
)
SELECT
    strftime(ended, '%Y%m') AS dt_ref,
    level,
    unidade,
    count(*) FILTER (newest = 0) AS companies_trim,
    count(*) FILTER (newest < 4) AS companies_year,
    count(cnpj) AS companies_acum,
    count(*) FILTER (oldest = 0) AS companies_new
FROM members
GROUP BY ALL
