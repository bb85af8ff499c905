-- uses: collaborations
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY unidade) AS size FROM collaborations)
SELECT
    a.unidade AS unit_a,
    b.unidade AS unit_b,
    count(*) AS shared_companies,
    a.size AS companies_a,
    b.size AS companies_b,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.cnpj = b.cnpj AND a.unidade < b.unidade
GROUP BY a.unidade, b.unidade, a.size, b.size
HAVING count(*) >= 3 AND 10 * count(*) >= a.size + b.size - count(*)
