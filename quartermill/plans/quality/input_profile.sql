-- An empty table gives one row of nulls, which names its columns but has no linha to count.
WITH cells (table_name, linha, column_name, v) AS (
    SELECT 'portfolio', *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN portfolio t ON true)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (linha))))
    UNION ALL
    SELECT 'projetos_empresas', *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN projetos_empresas t ON true)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (linha))))
    UNION ALL
    SELECT 'informacoes_empresas', *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN informacoes_empresas t ON true)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (linha))))
    UNION ALL
    SELECT 'info_unidades', *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN info_unidades t ON true)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (linha))))
    UNION ALL
    SELECT 'pedidos_pi', *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN pedidos_pi t ON true)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (linha))))
    UNION ALL
    SELECT 'municipios', *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN municipios t ON true)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (linha))))
    UNION ALL
    SELECT 'cnae', *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN cnae t ON true)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (linha))))
), counted AS (
    SELECT
        *,
        count(v) OVER (PARTITION BY table_name, column_name, v) AS uses,
        column_name NOT LIKE 'valor_%' AND column_name <> 'data_pedido' AS is_text
    FROM cells
    WHERE column_name <> 'registrado_em'
)
SELECT
    table_name,
    column_name,
    count(linha) AS row_count,
    count(linha) - count(v) AS null_count,
    count(DISTINCT v) AS distinct_count,
    max(uses) AS top_count,
    CASE WHEN is_text THEN count(*) FILTER (regexp_full_match(v, ' *')) END AS blank_count,
    CASE WHEN is_text THEN count(*) FILTER ((v LIKE ' %' OR v LIKE '% ') AND regexp_matches(v, '[^ ]')) END
        AS padded_count,
    CASE WHEN is_text THEN max(length(v)) END AS max_length
FROM counted
GROUP BY table_name, column_name, is_text
