-- uses: dated_files
SELECT
    folder_path,
    (row_number() OVER (PARTITION BY folder_path ORDER BY modified_at DESC, file_name, file_id))::INTEGER AS recency_rank,
    file_id,
    file_name,
    modified_at,
    'extrato_' || recency_rank || '.xlsx' AS new_name
FROM dated_files
WHERE modified_at IS NOT NULL AND ends_with(file_name, '.xlsx') AND NOT starts_with(file_name, '.')
QUALIFY recency_rank <= 7
