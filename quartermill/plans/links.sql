SELECT DISTINCT codigo_projeto, cnpj
FROM projetos_empresas
WHERE codigo_projeto IS NOT NULL AND cnpj IS NOT NULL
