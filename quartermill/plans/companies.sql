SELECT *
FROM informacoes_empresas
WHERE cnpj IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY linha) = 1
