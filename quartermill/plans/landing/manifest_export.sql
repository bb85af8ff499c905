SELECT DISTINCT
    nullif(folder_path, '') AS folder_path,
    nullif(file_id, '') AS file_id,
    nullif(file_name, '') AS file_name,
    major_version,
    minor_version,
    file_size,
    nullif(time_created, '') AS time_created,
    nullif(time_last_modified, '') AS time_last_modified
FROM arquivos
