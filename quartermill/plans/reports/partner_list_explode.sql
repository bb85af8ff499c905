-- uses: project_report
WITH lists AS (
    SELECT
        proj_01_cod_projeto AS cod_projeto,
        string_split(coalesce(proj_04_cod_ibge_empresa, 'nan'), '; ') AS places,
        string_split(coalesce(proj_06_nome_empresa, 'nan'), '; ') AS firms,
        string_split(coalesce(proj_07_cnae_empresa, 'nan'), '; ') AS industries
    FROM project_report
), items AS (
    SELECT *, unnest(generate_series(1, greatest(len(places), len(firms), len(industries)))) AS n FROM lists
)
SELECT
    cod_projeto,
    n::INTEGER AS item_no,
    nullif(places[n], 'nan') AS cod_ibge_empresa,
    nullif(firms[n], 'nan') AS nome_empresa,
    nullif(industries[n], 'nan') AS cnae_empresa,
    len(places) = len(firms) AND len(firms) = len(industries) AS aligned
FROM items
