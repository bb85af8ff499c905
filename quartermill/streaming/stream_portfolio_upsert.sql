-- uses: winning_revisions
SELECT *
FROM winning_revisions
JOIN (
    SELECT codigo_projeto, count(DISTINCT revisao_id) AS revision_count FROM portfolio_revisoes GROUP BY ALL
) USING (codigo_projeto)
