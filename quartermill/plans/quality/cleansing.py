"""Fix audit findings in copies of the input tables and log every change.

Rows with missing keys are dropped and duplicates are merged. Tax IDs and places with exactly one candidate are then
repaired. Links are deduplicated last, as repairs can create duplicates. The output causes no fan-out in report joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.text import fold_name
from quartermill.operators.aggregates import first_non_null_values
from quartermill.operators.joins import lookup
from quartermill.operators.key_filter import KeyFilter
from quartermill.operators.merging import union_all
from quartermill.operators.skew import HotKeys
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans.quality.keys import NATURAL_KEYS, find_tax_id_repairs
from quartermill.plans.quality.places import suggest_place_names
from quartermill.plans.reports.dimensions import COMPANY_PLACE_ALIASES, clean_places
from quartermill.plans.reports.quarterly import REPORTS, Report, build_shared_basis
from quartermill.session import run_concurrently
from quartermill.sinks.datasets import publish_period
from quartermill.sinks.table_sets import Draft
from quartermill.sources.tables import Inputs, loaded_tables, read_inputs
from quartermill.storage import output_folder, stage

LOG_TABLE = "cleansing_log"

_LINKS = "projetos_empresas"
_COMPANIES = "informacoes_empresas"
_PLACES = "municipios"


def merge_duplicates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge rows with the same key (null-safe) into the first row, taking each column's first non-null value.

    Returns the deduplicated rows, the removed duplicates with their ``kept_linha``, and the ``linha`` of rows that had
    nulls filled. Only the key count runs over the full table; rows with a unique key bypass the wide aggregation.
    """
    key_counts = df.groupBy(*key).agg(
        F.min("linha").alias("kept_linha"), F.count("*").alias("_rows")
    )
    dup_keys = stage(key_counts.filter("_rows > 1").drop("_rows"), "repeated-keys")
    hot_keys = HotKeys.of(df, key[0])
    dup_rows, unique_rows = KeyFilter(dup_keys.select(*key)).split(df, key)
    matched = lookup(dup_rows, dup_keys, key, null_safe=True, hot=hot_keys)
    matched = stage(matched, "repeated-rows")
    value_columns = df.drop("linha").columns
    last_source = F.greatest(
        *[F.min(F.when(F.isnotnull(name), F.col("linha"))) for name in df.columns]
    )
    merged = matched.groupBy("kept_linha").agg(
        *first_non_null_values(value_columns, ["linha"]),
        last_source.alias("_last_source"),
    )
    merged_rows = merged.withColumnRenamed("kept_linha", "linha")
    deduplicated = unique_rows.unionByName(merged_rows.drop("_last_source"))
    return (
        deduplicated,
        matched.filter("linha != kept_linha"),
        merged_rows.filter("_last_source > linha").select("linha"),
    )


class DeduplicatedSheet(NamedTuple):
    """Deduplicated rows (``remaining``), rejected rows with a reason (``set_aside``) and ``filled`` row numbers."""

    remaining: DataFrame
    set_aside: DataFrame
    filled: DataFrame


def deduplicate_sheet(name: str, sheet: DataFrame) -> DeduplicatedSheet:
    """Deduplicate a sheet on its natural key. Rows with a null key column are rejected, except in the links table."""
    first_key, *other_keys = filter(None, NATURAL_KEYS[name])
    keyed = sheet.withColumn(
        "_key", fold_name(first_key) if name == _PLACES else F.col(first_key)
    )
    has_valid_key = (
        F.lit(True) if name == _LINKS else F.isnotnull(F.concat(first_key, *other_keys))
    )
    deduplicated, duplicates, filled = merge_duplicates(
        keyed.filter(has_valid_key), ["_key", *other_keys]
    )
    rejected = [
        duplicates.drop("_key").withColumn("reason", F.lit("repeated_key")),
        sheet.filter(~has_valid_key).withColumn("reason", F.lit("missing_key")),
    ]
    return DeduplicatedSheet(
        deduplicated.select(sheet.columns), union_all(rejected), filled
    )


class _CleansingWriter:
    """Writes cleansed and quarantine tables to a draft and collects the change log entries."""

    def __init__(self, draft: Draft) -> None:
        self.draft, self.entries = draft, []

    def note(self, table: str, df: DataFrame, *columns: str) -> None:
        self.entries.append(
            df.selectExpr(f"'{table}' AS table_name", "linha", *columns)
        )

    def merged(self, name: str, sheet: DataFrame) -> DataFrame:
        deduplicated, rejected, filled = deduplicate_sheet(name, sheet)
        quarantine = self.draft.replace(f"quarantined_{name}", rejected)
        self.note(
            name,
            quarantine,
            "if(kept_linha IS NULL, 'dropped', 'merged') AS action",
            "kept_linha",
        )
        self.note(name, filled, "'filled' AS action")
        return deduplicated

    def repaired(self, name: str, df: DataFrame, column: str, action: str) -> DataFrame:
        """Overwrite ``column`` with each non-null ``new_value`` and log the changes."""
        df = stage(df, "repaired-rows")
        self.note(
            name,
            df.filter("new_value IS NOT NULL"),
            f"'{action}' AS action",
            "new_value",
        )
        return df.withColumn(column, F.coalesce("new_value", column)).drop("new_value")

    def store(self, name: str, sheet: DataFrame) -> DataFrame:
        return self.draft.replace(
            name, self.merged(name, sheet) if name in NATURAL_KEYS else sheet
        )

    def store_companies(self, companies: DataFrame, places: DataFrame) -> None:
        unique_matches = suggest_place_names(companies, places).filter("tied_count = 1")
        repairs = stage(
            unique_matches.selectExpr("municipio", "uf", "suggested_name AS new_value"),
            "place-repairs",
        )
        cleaned = clean_places(
            companies.withColumn("_typed", F.col("municipio")), COMPANY_PLACE_ALIASES
        )
        joined = lookup(
            cleaned, repairs, ["municipio", "uf"], hot=HotKeys.of(cleaned, "municipio")
        )
        with_raw_names = joined.withColumn("municipio", F.col("_typed")).drop("_typed")
        self.draft.replace(
            _COMPANIES,
            self.repaired(_COMPANIES, with_raw_names, "municipio", "place_repaired"),
        )

    def store_links(self, links: DataFrame, companies: DataFrame) -> None:
        unique_matches = find_tax_id_repairs(links, companies).filter(
            "repaired_cnpj IS NOT NULL"
        )
        repairs = stage(
            unique_matches.selectExpr("cnpj", "repaired_cnpj AS new_value"),
            "tax-id-repairs",
        )
        joined = lookup(links, repairs, ["cnpj"], hot=HotKeys.of(links, "cnpj"))
        self.store(_LINKS, self.repaired(_LINKS, joined, "cnpj", "id_repaired"))


def cleanse_inputs(inputs: Inputs, output_dir: str) -> DataFrame:
    """Write cleansed copies of the seven sheets to the data directory ``output_dir`` and return the change log.

    The same commit includes the log and a ``quarantined_NAME`` table of each sheet's dropped and duplicate rows.
    """
    spark = inputs.portfolio.sparkSession
    with loaded_tables(spark, output_dir).change() as draft:
        writer = _CleansingWriter(draft)
        other_sheets = {
            name: sheet
            for name, sheet in vars(inputs).items()
            if name not in (_LINKS, _COMPANIES)
        }
        companies, *_ = run_concurrently(
            spark,
            lambda: stage(
                writer.merged(_COMPANIES, inputs.informacoes_empresas),
                "merged-companies",
            ),
            *[
                partial(writer.store, name, sheet)
                for name, sheet in other_sheets.items()
            ],
        )
        run_concurrently(
            spark,
            partial(writer.store_companies, companies, draft.read(_PLACES)),
            partial(writer.store_links, inputs.projetos_empresas, companies),
        )
        log = union_all(writer.entries).select(
            "table_name", "linha", "action", "kept_linha", "new_value"
        )
        draft.replace(LOG_TABLE, log)
    return draft.read(LOG_TABLE)


def input_cleansing(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Fix duplicate keys, tax IDs and places in copies of the inputs, build the reports, and return the change log."""
    output_dir = output_folder(spark, destination)
    log = cleanse_inputs(read_inputs(spark, data_dir), f"{output_dir}/mended")
    basis = build_shared_basis(read_inputs(spark, f"{output_dir}/mended"), period)

    def publish(report: Report) -> None:
        publish_period(
            report.build(basis),
            f"{output_dir}/mended_reports/{report.name}",
            period.label,
        )

    run_concurrently(spark, *[partial(publish, report) for report in REPORTS])
    return log
