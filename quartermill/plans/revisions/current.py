"""Build the current state of the portfolio by applying its revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.dates import utc_date
from quartermill.operators.merging import overlay_by_priority, upsert
from quartermill.operators.ranking import get_first_rows, get_latest_rows
from quartermill.operators.skew import HotKeys
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.session import run_concurrently
from quartermill.sinks.datasets import replace_dataset
from quartermill.sinks.versions import read_version, write_version
from quartermill.sources.schemas import PROJECT_FIELDS
from quartermill.sources.tables import read_tables
from quartermill.storage import output_folder

# The latest revision takes precedence, with ties broken by highest ID. Both columns are null for
# original portfolio rows, so any revision supersedes them.
REVISION_ORDER = ("revisado_em", "revisao_id")
STORED_COLUMNS = (*PROJECT_FIELDS, "revisao_id", "revisado_em")


def init_portfolio_table(portfolio: DataFrame, folder: str) -> None:
    """Initialize the upsert target table with each project's first portfolio row."""
    unrevised = get_first_rows(portfolio, "codigo_projeto", "linha").selectExpr(
        *PROJECT_FIELDS, "bigint(NULL) AS revisao_id", "timestamp(NULL) AS revisado_em"
    )
    write_version(unrevised, f"{folder}/portfolio")


def merge_revisions(batch: DataFrame, folder: str, batch_name: str) -> None:
    """Upsert a batch into the portfolio table and quarantine revisions with a null project code.

    The table stays readable while the merge runs and if it fails, and batches may be replayed in any order.
    """
    spark = batch.sparkSession
    table_path = f"{folder}/portfolio"
    merged = upsert(
        read_version(spark, table_path),
        batch.select(*STORED_COLUMNS),
        "codigo_projeto",
        REVISION_ORDER,
    )
    run_concurrently(
        spark,
        lambda: write_version(merged, table_path),
        lambda: replace_dataset(
            batch.filter("codigo_projeto IS NULL"),
            f"{folder}/quarantine",
            f"batch={batch_name}",
        ),
    )


def portfolio_upsert(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
    batch_order: Sequence[str] = ("before", "during", "after", "during"),
) -> DataFrame:
    """Build the portfolio table by upserting the revisions received before, during and after ``period``.

    By default, the period's own batch is replayed at the end to simulate a redelivery.
    """
    portfolio, revisions = read_tables(
        spark, data_dir, "portfolio", "portfolio_revisoes"
    )
    received_date = utc_date("recebido_em")
    batch_filters = {
        "before": received_date < period.first_day,
        "during": received_date.between(period.first_day, period.last_day),
        "after": received_date > period.last_day,
    }
    folder = output_folder(spark, destination)
    init_portfolio_table(portfolio, folder)
    for name in batch_order:
        merge_revisions(revisions.filter(batch_filters[name]), folder, name)
    return read_version(spark, f"{folder}/portfolio")


def portfolio_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay revisions on the portfolio by month received. Each project keeps all rows of its latest source only."""
    portfolio, revisions = read_tables(
        spark, data_dir, "portfolio", "portfolio_revisoes"
    )
    month = F.date_format(utc_date("recebido_em"), "yyyy-MM").alias("source_label")
    sources = portfolio.selectExpr(
        "'base' AS source_label", "linha AS source_row", *PROJECT_FIELDS
    ).union(revisions.select(month, "revisao_id", *PROJECT_FIELDS))
    layers = sources.selectExpr(
        "*",
        "if(source_label = 'base', 0, int(replace(source_label, '-', ''))) AS layer",
    )
    return overlay_by_priority(
        layers, ["codigo_projeto"], "layer", HotKeys.of(sources, "codigo_projeto")
    ).select(sources.columns)


def portfolio_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each project's first portfolio row and latest revision, returning old and new values per changed field."""
    portfolio, revisions = read_tables(
        spark, data_dir, "portfolio", "portfolio_revisoes"
    )
    old = get_first_rows(portfolio, "codigo_projeto", "linha").alias("old")
    new = get_latest_rows(
        revisions.select(*STORED_COLUMNS), ["codigo_projeto"], REVISION_ORDER
    ).alias("new")
    fields = [name for name in PROJECT_FIELDS if name != "codigo_projeto"]
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in fields
    )
    return (
        old.join(new, "codigo_projeto")
        .selectExpr(
            "codigo_projeto",
            f"stack({len(fields)}, {stack_args}) AS (field_name, old_value, new_value)",
            "revisao_id",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
