-- uses: dated_files
SELECT
    folder_path,
    first(f.file_id ORDER BY f.modified_at DESC, f.file_name, f.file_id) FILTER (f.modified_at IS NOT NULL) AS file_id,
    first(f.file_name ORDER BY f.modified_at DESC, f.file_name) FILTER (f.modified_at IS NOT NULL) AS file_name,
    max(f.modified_at) AS modified_at,
    count(*) AS file_count,
    count(*) - count(f.modified_at) AS invalid_count
FROM dated_files f
GROUP BY folder_path
