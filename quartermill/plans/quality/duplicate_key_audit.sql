-- uses: folded_names
WITH keyed AS (
    SELECT 'portfolio' AS table_name, codigo_projeto AS key_1, NULL::VARCHAR AS key_2, * FROM portfolio
    UNION ALL BY NAME
    SELECT 'projetos_empresas' AS table_name, codigo_projeto AS key_1, cnpj AS key_2, * FROM projetos_empresas
    UNION ALL BY NAME
    SELECT 'informacoes_empresas' AS table_name, cnpj AS key_1, * FROM informacoes_empresas
    UNION ALL BY NAME
    SELECT 'info_unidades' AS table_name, unidade AS key_1, * FROM info_unidades
    UNION ALL BY NAME
    SELECT 'cnae' AS table_name, subclasse2 AS key_1, * FROM cnae
    UNION ALL BY NAME
    SELECT 'municipios' AS table_name, folded AS key_1, sg_uf AS key_2, m.*
    FROM municipios m LEFT JOIN folded_names ON name = no_municipio
), versions AS (
    SELECT * EXCLUDE (linha, registrado_em), count(*) AS copies, min(linha) AS lowest, max(linha) AS highest
    FROM keyed
    GROUP BY ALL
)
SELECT
    table_name,
    key_1,
    key_2,
    sum(copies)::BIGINT AS row_count,
    count(*) AS version_count,
    min(lowest) AS first_linha,
    max(highest) AS last_linha
FROM versions
GROUP BY ALL
HAVING row_count > 1
