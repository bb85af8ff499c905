SELECT relation, key_value, count(*) AS row_count, min(linha) AS first_linha
FROM (
    SELECT 'link_project', codigo_projeto, linha FROM projetos_empresas ANTI JOIN portfolio USING (codigo_projeto)
    UNION ALL
    SELECT 'filing_project', codigo_projeto, linha FROM pedidos_pi ANTI JOIN portfolio USING (codigo_projeto)
    UNION ALL
    SELECT 'link_company', cnpj, linha FROM projetos_empresas ANTI JOIN informacoes_empresas USING (cnpj)
    UNION ALL
    SELECT 'project_unit', unidade, linha FROM portfolio ANTI JOIN info_unidades USING (unidade)
    UNION ALL
    SELECT 'filing_unit', unidade, linha FROM pedidos_pi ANTI JOIN info_unidades USING (unidade)
    UNION ALL
    SELECT 'company_industry', cnae_subclasse, linha
    FROM informacoes_empresas ANTI JOIN cnae ON cnae_subclasse = subclasse2
) orphans (relation, key_value, linha)
GROUP BY ALL
