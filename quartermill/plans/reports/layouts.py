"""Output column names and order for the three published reports."""

from __future__ import annotations

from quartermill.operators.layout import Layout

PROJECT_REPORT = Layout(
    names={
        "dt_ref": "dt_ref",
        "dt_geracao": "dt_geracao",
        "unit_cod_municipio": "cod_ibge",
        "unit_no_municipio": "nome",
        "unit_cod_uf": "uf",
        "codigo_projeto": "proj_01_cod_projeto",
        "unidade": "proj_02_nome_ict",
        "unit_type": "proj_03_tipo_ict",
        "cod_municipio": "proj_04_cod_ibge_empresa",
        "municipio": "proj_05_nome_municipio_empresa",
        "empresa": "proj_06_nome_empresa",
        "cnae_subclasse": "proj_07_cnae_empresa",
        "nome_subclasse": "proj_08_nome_cnae_empresa",
        "titulo_publico": "proj_09_titulo_projeto",
        "data_contrato": "proj_10_dt_contrato",
        "data_termino": "proj_11_dt_final",
        "area_aplicacao": "proj_12_area_aplicacao",
        "tecnologia_habilitadora": "proj_13_tecnologia_habilitadora",
        "missoes": "proj_14_missao",
        "valor_total": "proj_15_val_total",
        "valor_fomento": "proj_16_val_aporte",
        "filings": "proj_17_pedidos_pi",
    },
    dates=("dt_geracao", "proj_10_dt_contrato", "proj_11_dt_final"),
    amounts=("proj_15_val_total", "proj_16_val_aporte"),
)

UNIT_MEASURES = {
    "projects_acum": "ind_03_proj_contrat_acum",
    "projects_trim": "ind_04_proj_contrat_trim",
    "value_acum": "ind_05_valor_proj_acum",
    "value_trim": "ind_06_valor_proj_trim",
    "funding_acum": "ind_07_valor_aporte_acum",
    "funding_trim": "ind_08_valor_aporte_trim",
    "companies_acum": "ind_09_emp_contrat_acum",
    "companies_trim": "ind_10_emp_contrat_trim",
    "filings_acum": "ind_11_prop_intelec_acum",
    "filings_trim": "ind_12_prop_intelec_trim",
}

UNIT_INDICATORS = Layout(
    names={
        "dt_ref": "dt_ref",
        "dt_geracao": "dt_geracao",
        "unit_cod_municipio": "cod_ibge",
        "unit_no_municipio": "nome",
        "unit_cod_uf": "uf",
        "unidade": "ind_01_nome_ict",
        "unit_type": "ind_02_tipo_ict",
        **UNIT_MEASURES,
    },
    amounts=(
        "ind_05_valor_proj_acum",
        "ind_06_valor_proj_trim",
        "ind_07_valor_aporte_acum",
        "ind_08_valor_aporte_trim",
    ),
)

COMPANY_REPORT = Layout(
    names={
        "dt_ref": "dt_ref",
        "dt_geracao": "dt_geracao",
        "cod_municipio": "cod_ibge",
        "municipio": "nome",
        "cod_uf": "uf",
        "known_cnpj": "emp_01_cnpj_empresa",
        "empresa": "emp_02_nome_empresa",
        "cnae_subclasse": "emp_03_cnae_empresa",
        "nome_subclasse": "emp_04_nome_cnae_empresa",
        "company_rows": "emp_05_num_proj_empresa",
        "codigo_projeto": "emp_06_cod_proj",
        "unit_cod_uf": "emp_07_uf_ict",
        "unit_cod_municipio": "emp_08_cod_ibge_ict",
        "unit_no_municipio": "emp_09_nome_municipio_ict",
        "unidade": "emp_10_nome_ict",
        "unit_type": "emp_11_tipo_ict",
        "cooperative": "emp_12_cooperativo",
        "project_rows": "emp_13_num_empresas_projeto",
        "titulo_publico": "emp_14_titulo_projeto",
        "data_contrato": "emp_15_dt_contrato",
        "data_termino": "emp_16_dt_final",
        "area_aplicacao": "emp_17_area_aplicacao",
        "tecnologia_habilitadora": "emp_18_tecnologia_habilitadora",
        "missoes": "emp_19_missao",
        "valor_total": "emp_20_val_total",
        "valor_fomento": "emp_21_val_aporte",
        "filings": "emp_22_pedidos_pi",
    },
    dates=("dt_geracao", "emp_15_dt_contrato", "emp_16_dt_final"),
    amounts=("emp_20_val_total", "emp_21_val_aporte"),
)
