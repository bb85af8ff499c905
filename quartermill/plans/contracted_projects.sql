-- uses: projects
SELECT
    *,
    year(contracted)::INTEGER AS contract_year,
    printf('%04d%02d', year(contracted), quarter(contracted) * 3) AS contract_quarter
FROM projects
WHERE contracted <= DATE '2024-09-30'
