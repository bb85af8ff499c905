"""Portfolio history: project versions (SCD Type 2), point-in-time lookups and restatements of closed quarters."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.dates import utc_date
from quartermill.operators.joins import as_of_join, fill_nulls_with_zero
from quartermill.operators.ordering import HOT_GROUP_ROWS, with_offset_columns
from quartermill.operators.ranking import get_first_rows, get_latest_rows
from quartermill.operators.skew import HotKeys, salted_join
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans.reports.basis import ReportBasis
from quartermill.plans.reports.layouts import UNIT_MEASURES
from quartermill.plans.reports.quarterly import UNIT_INDICATORS
from quartermill.plans.revisions.current import REVISION_ORDER
from quartermill.sinks.datasets import replace_dataset
from quartermill.sources.tables import Inputs, read_inputs, read_tables
from quartermill.storage import output_folder, stage

TRACKED_COLUMNS = ("unidade", "data_termino", "valor_fomento")
RESTATED_MEASURES = ("projects", "value", "companies", "filings")


def build_history(
    portfolio: DataFrame, revisions: DataFrame, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per project version, valid until a tracked column next changes."""
    keys = ["codigo_projeto"]
    order_by = ["valid_from"]
    state = F.struct(*TRACKED_COLUMNS).alias("state")
    dated_revisions = revisions.filter("revisado_em IS NOT NULL").select(
        *keys, F.col("revisado_em").alias("valid_from"), "revisao_id", state
    )
    states = (
        get_first_rows(portfolio, "codigo_projeto", "linha")
        .select(*keys, state)
        .unionByName(
            get_latest_rows(dated_revisions, keys + order_by, ["revisao_id"]).drop(
                "revisao_id"
            ),
            allowMissingColumns=True,
        )
    )
    with_previous = with_offset_columns(
        states, keys, order_by, -1, {"state": "previous"}, "state_no", hot_rows
    )
    versions = stage(
        with_previous.filter("state IS DISTINCT FROM previous").drop(
            "previous", "state_no"
        ),
        "openings",
    )
    return with_offset_columns(
        versions, keys, order_by, 1, {"valid_from": "valid_to"}, "version_no", hot_rows
    ).selectExpr(
        *keys,
        "int(version_no) AS version_no",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def portfolio_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write each project's history of unit, end date and funding, with validity intervals.

    Revisions without a timestamp cannot be ordered and are ignored. Timestamp ties are broken by the highest ID.
    """
    history = build_history(
        *read_tables(spark, data_dir, "portfolio", "portfolio_revisoes")
    )
    return replace_dataset(
        history, output_folder(spark, destination), "portfolio_history"
    )


def filings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing with its project's unit and funding as of the end of the filing day (UTC)."""
    filings, portfolio, revisions = read_tables(
        spark, data_dir, "pedidos_pi", "portfolio", "portfolio_revisoes"
    )
    state = F.struct("revisao_id", "unidade", "valor_fomento")
    revision_states = revisions.select(
        "codigo_projeto",
        utc_date("revisado_em").alias("data_pedido"),
        *REVISION_ORDER,
        state.alias("state"),
    )
    latest_per_day = get_latest_rows(
        revision_states, ["codigo_projeto", "data_pedido"], REVISION_ORDER
    ).drop(*REVISION_ORDER)
    original_states = (
        get_first_rows(portfolio, "codigo_projeto", "linha")
        .withColumn("revisao_id", F.lit(None).cast("bigint"))
        .select("codigo_projeto", state.alias("original"))
    )
    hot_keys = HotKeys.of(filings, "codigo_projeto")
    filings_with_state = as_of_join(
        filings, latest_per_day, "codigo_projeto", "data_pedido", hot_keys
    )
    return (
        salted_join(
            filings_with_state, original_states, "codigo_projeto", hot_keys, "left"
        )
        .withColumn(
            "state", F.when(F.isnotnull("data_pedido"), F.coalesce("state", "original"))
        )
        .selectExpr(
            "linha",
            "codigo_projeto",
            "data_pedido",
            "state.revisao_id",
            "state.unidade AS project_unit",
            "state.valor_fomento",
            "state.unidade = unidade AS same_unit",
        )
    )


def period_restatement(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Return the units whose published indicators would change if a closed period were rerun with late-arriving rows."""

    def build_indicators(inputs: Inputs, suffix: str) -> DataFrame:
        measures = [
            f"{UNIT_MEASURES[f'{measure}_acum']} AS {measure}_{suffix}"
            for measure in RESTATED_MEASURES
        ]
        return UNIT_INDICATORS.build(ReportBasis(inputs, period)).selectExpr(
            "ind_01_nome_ict AS unidade", *measures
        )

    current_inputs = read_inputs(spark, data_dir)
    original_inputs = current_inputs.entered_before(
        period.generated_on + timedelta(days=1),
        "portfolio",
        "projetos_empresas",
        "pedidos_pi",
    )
    columns = [
        f"{measure}_{suffix}"
        for measure in RESTATED_MEASURES
        for suffix in ("old", "new")
    ]
    change_kind = (
        F.when(F.col("projects_old") == 0, "added")
        .when(F.col("projects_new") == 0, "removed")
        .otherwise("changed")
    )
    return (
        fill_nulls_with_zero(
            build_indicators(original_inputs, "old").join(
                build_indicators(current_inputs, "new"), "unidade", "full"
            ),
            columns,
        )
        .filter(
            " OR ".join(
                f"{measure}_old != {measure}_new" for measure in RESTATED_MEASURES
            )
        )
        .select("unidade", change_kind.alias("change_kind"), *columns)
    )
