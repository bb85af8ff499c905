-- uses: contracted_projects, links
WITH pairs AS (
    SELECT unidade, cnpj, count(*) AS project_count, coalesce(sum(valor_fomento), 0)::DECIMAL(28, 2) AS funding
    FROM contracted_projects JOIN links USING (codigo_projeto)
    GROUP BY ALL
)
SELECT
    unidade,
    (row_number() OVER (PARTITION BY unidade ORDER BY project_count DESC, funding DESC, cnpj))::INTEGER AS company_rank,
    cnpj,
    project_count,
    funding,
    project_count / unit_projects AS project_share
FROM pairs JOIN (SELECT unidade, count(*) AS unit_projects FROM contracted_projects GROUP BY ALL) USING (unidade)
QUALIFY company_rank <= 5
