WITH RECURSIVE placed AS (
    SELECT file_id, file_size, folder_path AS own_path, folder_path FROM arquivos
    UNION
    SELECT file_id, file_size, own_path, regexp_replace(folder_path, '/[^/]*$', '') FROM placed
), folders AS (
    SELECT
        folder_path,
        CASE WHEN contains(folder_path, '/') THEN regexp_replace(folder_path, '/[^/]*$', '') END AS parent_path,
        count(*) FILTER (own_path = folder_path) AS direct_files,
        count(*) AS total_files,
        coalesce(sum(file_size), 0)::BIGINT AS total_bytes
    FROM placed
    GROUP BY folder_path
)
SELECT
    folder_path,
    parent_path,
    len(string_split(folder_path, '/'))::INTEGER AS folder_depth,
    (SELECT count(*) FROM folders child WHERE child.parent_path = f.folder_path) AS subfolder_count,
    direct_files,
    total_files,
    total_bytes
FROM folders f
