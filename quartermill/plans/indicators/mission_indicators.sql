-- uses: contracted_projects
WITH items AS (
    SELECT DISTINCT codigo_projeto, trim(unnest(string_split(missoes, '; ')), ' ') AS mission FROM contracted_projects
), assigned AS (
    SELECT *, count(*) OVER (PARTITION BY codigo_projeto) AS missions
    FROM contracted_projects LEFT JOIN (FROM items WHERE mission <> '') USING (codigo_projeto)
)
SELECT
    mission,
    contract_year,
    count(*) AS project_count,
    count(*) FILTER (missions = 1) AS sole_count,
    count(DISTINCT unidade) AS unit_count,
    coalesce(sum(valor_fomento), 0)::DECIMAL(28, 2) AS funding
FROM assigned
GROUP BY ALL
