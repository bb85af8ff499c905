-- uses: links
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY cnpj) AS size FROM links)
SELECT
    a.cnpj AS cnpj_a,
    b.cnpj AS cnpj_b,
    count(*) AS shared_projects,
    a.size AS projects_a,
    b.size AS projects_b,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.codigo_projeto = b.codigo_projeto AND a.cnpj < b.cnpj
GROUP BY a.cnpj, b.cnpj, a.size, b.size
HAVING count(*) >= 2
