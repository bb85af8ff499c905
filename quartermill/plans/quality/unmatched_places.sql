-- uses: company_dimension, unit_dimension, official_places
WITH unmatched AS (
    SELECT 'company' AS origin, municipio, uf, count(DISTINCT empresa_linha) AS row_count
    FROM company_dimension WHERE municipio_linha IS NULL GROUP BY ALL
    UNION ALL
    SELECT 'unit', municipio, uf, count(*) FROM unit_dimension WHERE municipio_linha IS NULL GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(DISTINCT sg_uf) FROM official_places WHERE no_municipio = municipio) AS states_with_name
    FROM unmatched
)
SELECT
    origin,
    municipio,
    uf,
    CASE
        WHEN municipio IS NULL THEN 'no_name'
        WHEN uf IS NULL THEN 'no_state'
        WHEN states_with_name > 0 THEN 'wrong_state'
        ELSE 'unknown_name'
    END AS reason,
    row_count,
    states_with_name
FROM counted
