WITH files AS (
    SELECT planilha_id, remessa_id, file_name, octet_length(file_content) AS file_size
    FROM planilhas
    WHERE folder_path = 'origem'
)
SELECT 'all' AS request, * FROM files
UNION ALL SELECT 'name', * FROM files WHERE file_name = 'pedidos_pi.xlsx'
UNION ALL SELECT 'regex', * FROM files WHERE regexp_matches(file_name, 'portfolio|_empresas')
UNION ALL SELECT 'suffix', * FROM files WHERE ends_with(file_name, '.xlsx')
UNION ALL SELECT 'glob', * FROM files WHERE file_name GLOB 'p*.xlsx'
