-- uses: dated_portfolio, project_report
WITH absent AS (
    SELECT codigo_projeto FROM portfolio UNION SELECT codigo_projeto FROM projetos_empresas
    EXCEPT SELECT proj_01_cod_projeto FROM project_report
), counted AS (
    SELECT
        a.codigo_projeto,
        count(p.linha) AS portfolio_rows,
        (SELECT count(*) FROM projetos_empresas l WHERE l.codigo_projeto = a.codigo_projeto) AS link_rows,
        count(p.contracted) AS dated_rows,
        arg_min(p.valor_fomento, p.linha) AS valor_fomento
    FROM absent a
    LEFT JOIN dated_portfolio p ON p.codigo_projeto = a.codigo_projeto
    WHERE a.codigo_projeto IS NOT NULL
    GROUP BY a.codigo_projeto
)
SELECT
    codigo_projeto,
    CASE
        WHEN portfolio_rows = 0 THEN 'not_in_portfolio'
        WHEN link_rows = 0 THEN 'no_link'
        WHEN dated_rows = 0 THEN 'no_valid_date'
        ELSE 'after_cutoff'
    END AS reason,
    portfolio_rows,
    link_rows,
    valor_fomento
FROM counted
