-- uses: ordered_links, company_dimension
SELECT l.cnpj, count(DISTINCT link_linha) AS link_rows, count(*) AS report_rows
FROM ordered_links l
LEFT JOIN company_dimension c ON c.cnpj IS NOT DISTINCT FROM l.cnpj
WHERE codigo_projeto IS NOT NULL AND contracted <= DATE '2024-09-30'
GROUP BY l.cnpj
HAVING report_rows > link_rows
