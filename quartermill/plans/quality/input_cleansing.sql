-- uses: official_places, tax_id_repair_on_merged_inputs
-- uses: company_dimension_on_merged_inputs, place_alias_suggestions_on_merged_inputs
WITH repaired_links AS (
    SELECT l.*, r.repaired_cnpj FROM projetos_empresas l LEFT JOIN tax_id_repair_on_merged_inputs r USING (cnpj)
), keyed (table_name, linha, key, cells) AS (
    SELECT 'portfolio', linha, [codigo_projeto], to_json(t) FROM portfolio t
    UNION ALL SELECT 'informacoes_empresas', linha, [cnpj], to_json(t) FROM informacoes_empresas t
    UNION ALL SELECT 'info_unidades', linha, [unidade], to_json(t) FROM info_unidades t
    UNION ALL SELECT 'municipios', linha, [no_municipio, sg_uf], to_json(t) FROM official_places t
    UNION ALL SELECT 'cnae', linha, [subclasse2], to_json(t) FROM cnae t
    UNION ALL
    SELECT 'projetos_empresas', linha, [codigo_projeto, coalesce(repaired_cnpj, cnpj)], json_object('at', registrado_em)
    FROM repaired_links
), judged AS (
    SELECT
        *,
        [cell IS NOT NULL FOR cell IN json_extract_string(cells, '$.*')] AS known,
        table_name != 'projetos_empresas' AND list_count(key) < len(key) AS is_dropped,
        min(linha) OVER (PARTITION BY table_name, key) AS kept_linha,
        arg_min(known, linha) OVER (PARTITION BY table_name, key) AS kept_knows
    FROM keyed
)
SELECT table_name, linha, 'dropped' AS action, NULL::BIGINT AS kept_linha, NULL::VARCHAR AS new_value
FROM judged WHERE is_dropped
UNION SELECT table_name, linha, 'merged', kept_linha, NULL FROM judged WHERE NOT is_dropped AND linha != kept_linha
UNION SELECT table_name, kept_linha, 'filled', NULL, NULL FROM judged
WHERE NOT is_dropped AND list_contains([known[n] AND NOT kept_knows[n] FOR n IN generate_series(1, len(known))], true)
UNION SELECT 'projetos_empresas', linha, 'id_repaired', NULL, repaired_cnpj FROM repaired_links
WHERE repaired_cnpj IS NOT NULL
UNION SELECT 'informacoes_empresas', empresa_linha, 'place_repaired', NULL, suggested_name
FROM company_dimension_on_merged_inputs JOIN place_alias_suggestions_on_merged_inputs USING (municipio, uf)
WHERE tied_count = 1
