WITH forms AS (
    SELECT
        cnpj,
        regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits,
        CASE WHEN length(digits) BETWEEN 1 AND 14 THEN lpad(digits, 14, '0') END AS normal_form
    FROM (SELECT cnpj FROM projetos_empresas UNION SELECT cnpj FROM informacoes_empresas)
), strays AS (
    SELECT cnpj, count(*) AS link_rows, normal_form
    FROM projetos_empresas ANTI JOIN informacoes_empresas USING (cnpj) JOIN forms USING (cnpj)
    GROUP BY ALL
)
SELECT
    s.cnpj,
    s.link_rows,
    s.normal_form,
    CASE
        WHEN s.normal_form IS NULL THEN 'malformed'
        WHEN count(k.cnpj) = 0 THEN 'unknown'
        WHEN count(k.cnpj) = 1 THEN 'repaired'
        ELSE 'ambiguous'
    END AS status,
    CASE WHEN count(k.cnpj) = 1 THEN min(k.cnpj) END AS repaired_cnpj
FROM strays s
LEFT JOIN (FROM forms SEMI JOIN informacoes_empresas USING (cnpj)) k ON k.normal_form = s.normal_form
GROUP BY s.cnpj, s.link_rows, s.normal_form
