-- uses: contracted_projects, links, companies
SELECT *, link_count / sum(link_count) OVER (PARTITION BY company_uf) AS link_share
FROM (
    SELECT
        upper(trim(c.uf, ' ')) AS company_uf,
        upper(trim(u.uf, ' ')) AS unit_uf,
        count(*) AS link_count,
        count(DISTINCT cnpj) AS company_count,
        count(DISTINCT codigo_projeto) AS project_count
    FROM contracted_projects
    JOIN links USING (codigo_projeto)
    LEFT JOIN companies c USING (cnpj)
    LEFT JOIN (SELECT unidade, first(uf ORDER BY linha) AS uf FROM info_unidades GROUP BY ALL) u USING (unidade)
    GROUP BY ALL
)
