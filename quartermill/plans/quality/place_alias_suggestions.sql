-- uses: unmatched_places, official_places
-- levenshtein counts bytes here, which is the same as characters for folded Latin names.
WITH nearest AS (
    SELECT u.municipio, u.uf, u.row_count, p.*, levenshtein(u.municipio, p.no_municipio)::INTEGER AS edit_count
    FROM unmatched_places u
    JOIN official_places p ON p.sg_uf = u.uf
    WHERE origin = 'company' AND edit_count <= 2
    QUALIFY rank() OVER (PARTITION BY u.municipio, u.uf ORDER BY edit_count) = 1
)
SELECT
    municipio,
    uf,
    first(no_municipio ORDER BY linha) AS suggested_name,
    first(cod_municipio ORDER BY linha) AS cod_municipio,
    edit_count,
    count(*) AS tied_count,
    row_count
FROM nearest
GROUP BY ALL
