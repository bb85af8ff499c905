"""Views that show a derived column alongside its source columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions import dates, lists, money, text
from quartermill.operators.aggregates import group_by_non_null_key
from quartermill.operators.joins import fill_nulls_with_zero
from quartermill.plans.reports.basis import PRIVATE_INSTITUTION_PATTERN, unit_type
from quartermill.plans.reports.dimensions import COMPANY_PLACE_ALIASES
from quartermill.plans.reports.quarterly import cooperative
from quartermill.sources.schemas import AMOUNT_COLUMNS
from quartermill.sources.tables import read_table

UNACCENTED_PLACES_SQL = """
SELECT linha, municipio, strip_accents(
    municipio.replace('ß', 'ss').replace('œ', 'oe').replace('Œ', 'OE').replace('º', 'o').replace('’', '''')
) AS unaccented
FROM informacoes_empresas
"""


def unaccented_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from company municipality names."""
    companies = read_table(spark, data_dir, "informacoes_empresas")
    return companies.select(
        "linha", "municipio", text.fold_accents("municipio").alias("unaccented")
    )


FOLDED_PLACES_SQL = """
-- uses: folded_names
SELECT linha, municipio, folded FROM informacoes_empresas LEFT JOIN folded_names ON name = municipio
"""


def folded_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize company municipality names to unaccented uppercase, the form the alias rules match against."""
    companies = read_table(spark, data_dir, "informacoes_empresas")
    return companies.select(
        "linha", "municipio", text.fold_name("municipio").alias("folded")
    )


CLEANED_PLACES_SQL = """
-- uses: company_dimension
SELECT DISTINCT e.linha, e.municipio, d.municipio AS cleaned
FROM informacoes_empresas e JOIN company_dimension d ON d.empresa_linha = e.linha
"""


def cleaned_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alias rules to company municipality names to produce the lookup key."""
    cleaned = text.rewrite_aliases("folded", COMPANY_PLACE_ALIASES).alias("cleaned")
    return folded_places(spark, data_dir).select("linha", "municipio", cleaned)


PRIVATE_MENTIONS_SQL = """
SELECT linha, tipo_instituicao, regexp_matches(tipo_instituicao, 'Privada|Privado') AS says_private FROM info_unidades
"""


def private_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag units whose institution type is explicitly private. The flag is null where the reports default to private."""
    is_private = text.contains_pattern(
        "tipo_instituicao", PRIVATE_INSTITUTION_PATTERN
    ).alias("says_private")
    return read_table(spark, data_dir, "info_unidades").select(
        "linha", "tipo_instituicao", is_private
    )


UNIT_TYPES_SQL = """
SELECT linha, unidade, if(NOT regexp_matches(tipo_instituicao, 'Privada|Privado'), 'Pública', 'Privada') AS tipo_ict
FROM info_unidades
"""


def unit_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unit row as public or private, as published in the reports."""
    units = read_table(spark, data_dir, "info_unidades")
    return units.select(
        "linha", "unidade", unit_type("tipo_instituicao").alias("tipo_ict")
    )


COOPERATIVE_PROJECTS_SQL = """
SELECT codigo_projeto, count(*) AS link_rows, if(count(*) > 1, 'Sim', 'Não') AS cooperativo
FROM projetos_empresas WHERE codigo_projeto IS NOT NULL GROUP BY codigo_projeto
"""


def cooperative_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked project's link count and the cooperative flag derived from it."""
    links = read_table(spark, data_dir, "projetos_empresas")
    link_counts = group_by_non_null_key(links, "codigo_projeto").agg(
        F.count("*").alias("link_rows")
    )
    return link_counts.withColumn("cooperativo", cooperative("link_rows"))


CONTRACT_DATES_SQL = """
-- uses: dated_portfolio
SELECT linha, data_contrato, contracted FROM dated_portfolio
"""


def contract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed contract dates."""
    portfolio = read_table(spark, data_dir, "portfolio")
    return portfolio.select(
        "linha", "data_contrato", dates.parse_date("data_contrato").alias("contracted")
    )


MODIFICATION_TIMES_SQL = """
-- uses: dated_files
SELECT file_id, time_last_modified, modified_at FROM arquivos JOIN dated_files USING (file_id)
"""


def modification_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed modification timestamps of the library files."""
    modified_at = dates.parse_timestamp("time_last_modified").alias("modified_at")
    return read_table(spark, data_dir, "arquivos").select(
        "file_id", "time_last_modified", modified_at
    )


FUNDING_TEXTS_SQL = "SELECT linha, coalesce(valor_fomento::VARCHAR, 'nan') AS valor_fomento FROM portfolio"


def funding_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast funding to a non-null string, for tools that accept neither decimals nor nulls."""
    funding = text.as_text("valor_fomento", lists.NULL_TOKEN).alias("valor_fomento")
    return read_table(spark, data_dir, "portfolio").select("linha", funding)


PROJECT_TOTALS_SQL = """
-- uses: dated_portfolio
SELECT linha, codigo_projeto, valor_total::DECIMAL(28, 2) AS valor_total FROM dated_portfolio
"""


def project_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts in each portfolio row. The total is null if any amount is null."""
    portfolio = read_table(spark, data_dir, "portfolio")
    return portfolio.select(
        "linha", "codigo_projeto", money.row_total(*AMOUNT_COLUMNS).alias("valor_total")
    )


AMOUNTS_OR_ZERO_SQL = (
    "SELECT linha, unidade, coalesce(COLUMNS('^valor_'), 0) FROM portfolio"
)


def amounts_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio row's amounts, with nulls replaced by 0."""
    portfolio = read_table(spark, data_dir, "portfolio")
    return fill_nulls_with_zero(
        portfolio.select("linha", "unidade", *AMOUNT_COLUMNS), AMOUNT_COLUMNS
    )


LEADING_MISSIONS_SQL = """
SELECT linha, string_split(missoes, '; ')[1] AS first_mission, len(string_split(missoes, '; '))::INTEGER AS item_count
FROM portfolio
"""


def leading_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first item and the length of each portfolio row's mission list."""
    missions = lists.split_list("missoes")
    return read_table(spark, data_dir, "portfolio").select(
        "linha",
        missions[0].alias("first_mission"),
        F.array_size(missions).alias("item_count"),
    )


MISSION_ITEMS_SQL = """
SELECT linha, unnest(coalesce(string_split(missoes, '; '), [NULL])) AS mission FROM portfolio
"""


def mission_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each mission list into one row per raw item, keeping rows whose list is null."""
    mission = F.explode_outer(lists.split_list("missoes")).alias("mission")
    return read_table(spark, data_dir, "portfolio").select("linha", mission)


CONTRACTS_FOR_DISPLAY_SQL = """
-- uses: dated_portfolio
SELECT
    linha,
    strftime(contracted, '%d/%m/%Y') AS dt_contrato,
    'R$ ' || if(valor_fomento < 0, '-', '') || format('{:,}', trunc(abs(valor_fomento))::BIGINT)
        || right(valor_fomento::VARCHAR, 3) AS val_aporte
FROM dated_portfolio
"""


def contracts_for_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each portfolio row's contract date and funding for display."""
    return read_table(spark, data_dir, "portfolio").select(
        "linha",
        dates.format_date(dates.parse_date("data_contrato")).alias("dt_contrato"),
        money.format_money("valor_fomento").alias("val_aporte"),
    )


ARRIVAL_LABELS_SQL = """
SELECT revisao_id, strftime(make_timestamp(epoch_us(recebido_em)), '%Y.%m.%d_%Hh%Mm%Ss') AS arrival_label
FROM portfolio_revisoes
"""


def arrival_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each revision's arrival time as a snapshot label, so revisions and snapshots sort together."""
    revisions = read_table(spark, data_dir, "portfolio_revisoes")
    return revisions.select(
        "revisao_id", dates.format_run_time("recebido_em").alias("arrival_label")
    )
