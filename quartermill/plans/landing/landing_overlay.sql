SELECT
    remessa_id,
    file_name,
    planilha_id,
    folder_path,
    regexp_replace(file_name, '\.[^.]*$', '') AS table_name,
    octet_length(file_content) AS file_size,
    sha256(file_content) AS content_sha256,
    count(*) OVER (PARTITION BY remessa_id, file_name) > 1 AS replaced
FROM planilhas
WHERE folder_path IN ('origem', 'apoio')
QUALIFY row_number() OVER (PARTITION BY remessa_id, file_name ORDER BY folder_path = 'apoio' DESC) = 1
