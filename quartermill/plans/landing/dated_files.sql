SELECT DISTINCT
    folder_path,
    file_id,
    file_name,
    CASE WHEN regexp_full_match(time_last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
        THEN try_strptime(time_last_modified, '%Y-%m-%dT%H:%M:%SZ') END AS modified_at
FROM arquivos
