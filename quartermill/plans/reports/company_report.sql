-- uses: project_report, ordered_links, company_dimension
SELECT
    r.dt_ref,
    r.dt_geracao,
    c.cod_municipio AS cod_ibge,
    c.municipio AS nome,
    c.cod_uf AS uf,
    c.cnpj AS emp_01_cnpj_empresa,
    c.empresa AS emp_02_nome_empresa,
    c.cnae_subclasse AS emp_03_cnae_empresa,
    c.nome_subclasse AS emp_04_nome_cnae_empresa,
    CASE WHEN l.cnpj IS NOT NULL THEN count(*) OVER (PARTITION BY l.cnpj) END AS emp_05_num_proj_empresa,
    r.proj_01_cod_projeto AS emp_06_cod_proj,
    r.uf AS emp_07_uf_ict,
    r.cod_ibge AS emp_08_cod_ibge_ict,
    r.nome AS emp_09_nome_municipio_ict,
    r.proj_02_nome_ict AS emp_10_nome_ict,
    r.proj_03_tipo_ict AS emp_11_tipo_ict,
    CASE WHEN count(*) OVER (PARTITION BY l.codigo_projeto) > 1 THEN 'Sim' ELSE 'Não' END AS emp_12_cooperativo,
    count(*) OVER (PARTITION BY l.codigo_projeto) AS emp_13_num_empresas_projeto,
    r.proj_09_titulo_projeto AS emp_14_titulo_projeto,
    r.proj_10_dt_contrato AS emp_15_dt_contrato,
    r.proj_11_dt_final AS emp_16_dt_final,
    r.proj_12_area_aplicacao AS emp_17_area_aplicacao,
    r.proj_13_tecnologia_habilitadora AS emp_18_tecnologia_habilitadora,
    r.proj_14_missao AS emp_19_missao,
    r.proj_15_val_total AS emp_20_val_total,
    r.proj_16_val_aporte AS emp_21_val_aporte,
    r.proj_17_pedidos_pi AS emp_22_pedidos_pi
FROM project_report r
JOIN ordered_links l ON l.codigo_projeto = r.proj_01_cod_projeto AND l.contracted <= DATE '2024-09-30'
LEFT JOIN company_dimension c ON c.cnpj IS NOT DISTINCT FROM l.cnpj
