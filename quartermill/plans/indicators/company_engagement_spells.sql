-- uses: projects, links
-- A spell closes on a day by which as many projects have ended as have begun.
WITH spans AS (
    FROM projects JOIN links USING (codigo_projeto) WHERE contracted <= ended
), days AS (
    SELECT cnpj, day, count(*) FILTER (step = 1) AS begun, sum(sum(step)) OVER (PARTITION BY cnpj ORDER BY day) AS open
    FROM (SELECT cnpj, contracted AS day, 1 AS step FROM spans UNION ALL SELECT cnpj, ended + 1, -1 FROM spans)
    GROUP BY cnpj, day
), numbered AS (
    SELECT *, count(*) FILTER (open = 0) OVER (PARTITION BY cnpj ORDER BY day) + (open > 0)::INTEGER AS spell FROM days
)
SELECT
    cnpj,
    spell::INTEGER AS spell_no,
    min(day) AS start_date,
    max(day) - 1 AS end_date,
    sum(begun)::BIGINT AS project_count,
    (min(day) - lag(max(day)) OVER (PARTITION BY cnpj ORDER BY spell))::INTEGER AS gap_days
FROM numbered
GROUP BY cnpj, spell
