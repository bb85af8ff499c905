-- uses: ordered_links
-- arg_min skips null values.
SELECT
    '202409' AS dt_ref,
    DATE '2024-11-05' AS dt_geracao,
    arg_min(unidade_cod_municipio, link_order) AS cod_ibge,
    arg_min(unidade_municipio, link_order) AS nome,
    arg_min(unidade_cod_uf, link_order) AS uf,
    codigo_projeto AS proj_01_cod_projeto,
    arg_min(unidade, link_order) AS proj_02_nome_ict,
    arg_min(
        CASE WHEN NOT regexp_matches(tipo_instituicao, 'Privada|Privado') THEN 'Pública' ELSE 'Privada' END, link_order
    ) AS proj_03_tipo_ict,
    nullif(string_agg(coalesce(empresa_cod_municipio, 'nan'), '; ' ORDER BY link_order), 'nan')
        AS proj_04_cod_ibge_empresa,
    nullif(string_agg(coalesce(empresa_municipio, 'nan'), '; ' ORDER BY link_order), 'nan')
        AS proj_05_nome_municipio_empresa,
    nullif(string_agg(coalesce(empresa, 'nan'), '; ' ORDER BY link_order), 'nan') AS proj_06_nome_empresa,
    nullif(string_agg(coalesce(cnae_subclasse, 'nan'), '; ' ORDER BY link_order), 'nan') AS proj_07_cnae_empresa,
    nullif(string_agg(coalesce(nome_subclasse, 'nan'), '; ' ORDER BY link_order), 'nan') AS proj_08_nome_cnae_empresa,
    arg_min(titulo_publico, link_order) AS proj_09_titulo_projeto,
    arg_min(contracted, link_order) AS proj_10_dt_contrato,
    first(ended ORDER BY link_order) FILTER (data_termino IS NOT NULL) AS proj_11_dt_final,
    arg_min(area_aplicacao, link_order) AS proj_12_area_aplicacao,
    arg_min(tecnologia_habilitadora, link_order) AS proj_13_tecnologia_habilitadora,
    arg_min(missoes, link_order) AS proj_14_missao,
    arg_min(valor_total, link_order)::DECIMAL(28, 2) AS proj_15_val_total,
    arg_min(valor_fomento, link_order)::DECIMAL(28, 2) AS proj_16_val_aporte,
    (
        SELECT count(*) FROM pedidos_pi f
        WHERE f.codigo_projeto = l.codigo_projeto AND f.data_pedido <= DATE '2024-09-30'
    ) AS proj_17_pedidos_pi
FROM ordered_links l
WHERE codigo_projeto IS NOT NULL AND contracted <= DATE '2024-09-30'
GROUP BY codigo_projeto
