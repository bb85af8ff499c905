-- uses: contracted_projects, links
WITH active AS (
    SELECT DISTINCT cnpj, contract_year FROM contracted_projects JOIN links USING (codigo_projeto)
), cohorts AS (
    SELECT cnpj, min(contract_year) AS cohort_year, count(*) OVER (PARTITION BY min(contract_year)) AS cohort_size
    FROM active
    GROUP BY cnpj
)
SELECT
    cohort_year,
    contract_year - cohort_year AS years_since,
    count(*) AS active_companies,
    cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (cnpj)
GROUP BY cohort_year, contract_year, cohort_size
