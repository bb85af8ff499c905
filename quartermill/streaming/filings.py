"""Join the contract and filing feeds to find filings made in a project's first year.

Either side may arrive first, with unbounded delay, so both must be retained indefinitely. They are stored as
Parquet rather than as join state: state would grow without bound and put all rows of a hot project
in one task. The history is partitioned by side and by ``span`` (a 365-day bucket), so a batch reads only the
partitions it can match. The join handles skew by splitting hot project codes on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quartermill.functions.dates import parse_date
from quartermill.operators.joins import lookup
from quartermill.operators.skew import HotKeys
from quartermill.sinks.datasets import replace_dataset
from quartermill.streaming.feeds import REPLAY_BATCHES, read_feed, replay, start

FIRST_YEAR_DAYS = 365
_PLACE = ["is_contract", "span"]


def _join_contracts_to_filings(
    contract_events: DataFrame, filing_events: DataFrame
) -> DataFrame:
    """Join contracts to their first-year filings, which can only fall in the contract's span or the next one."""
    contracts = contract_events.selectExpr(
        "linha AS portfolio_linha",
        "codigo_projeto",
        "unidade",
        "day AS data_contrato",
        "explode(array(span, span + 1)) AS span",
    )
    filings = filing_events.selectExpr(
        "linha AS pedido_linha", "codigo_projeto", "day AS data_pedido", "span"
    )
    filing_hot_keys, contract_hot_keys = (
        HotKeys.of(events, "codigo_projeto")
        for events in (filing_events, contract_events)
    )
    return (
        lookup(
            filings,
            contracts,
            ["codigo_projeto", "span"],
            how="inner",
            hot=filing_hot_keys,
            crowded=contract_hot_keys,
        )
        .select(
            "portfolio_linha",
            "pedido_linha",
            "codigo_projeto",
            "unidade",
            "data_contrato",
            "data_pedido",
        )
        .withColumn("days_after", F.datediff("data_pedido", "data_contrato"))
        .filter(F.col("days_after").between(0, FIRST_YEAR_DAYS))
    )


def _is_in_nearby_span(events: DataFrame, offset: int) -> Column:
    """Build a filter for each span in ``events`` and that span plus ``offset``. Spans are yearly, so safe to collect."""
    spans = [row.span for row in events.select("span").distinct().collect()]
    return F.col("span").isin(spans + [span + offset for span in spans])


def match_batch(events: DataFrame, batch_id: int, folder: str) -> None:
    """Add a micro-batch to the history and write the contract-filing pairs it completes. This is idempotent."""
    events_with_span = events.withColumn(
        "span", F.floor(F.unix_date("day") / FIRST_YEAR_DAYS).cast("int")
    )
    writer = (
        events_with_span.hint("rebalance", *_PLACE)
        .write.partitionBy(_PLACE)
        .option("partitionOverwriteMode", "static")
    )
    writer.mode("overwrite").parquet(f"{folder}/seen/batch={batch_id}")
    history = events.sparkSession.read.schema(
        f"{events_with_span.schema.toDDL()}, batch bigint"
    ).parquet(f"{folder}/seen")
    is_new = F.col("batch") == batch_id
    is_earlier = F.col("batch") < batch_id
    contracts = history.filter("is_contract")
    filings = history.filter("NOT is_contract")
    filing_span_filter = _is_in_nearby_span(contracts.filter(is_new), 1)
    contract_span_filter = _is_in_nearby_span(filings.filter(is_new), -1)
    new_contract_matches = _join_contracts_to_filings(
        contracts.filter(is_new),
        filings.filter((is_new | is_earlier) & filing_span_filter),
    )
    new_filing_matches = _join_contracts_to_filings(
        contracts.filter(is_earlier & contract_span_filter), filings.filter(is_new)
    )
    replace_dataset(
        new_contract_matches.union(new_filing_matches),
        f"{folder}/first_year_filings",
        f"batch={batch_id}",
    )


def start_project_filings(
    spark: SparkSession, feeds: str, folder: str
) -> list[StreamingQuery]:
    """Start a query that joins new contracts to all filings, and new filings to all contracts."""
    contracts = read_feed(spark, feeds, "portfolio").select(
        F.lit(True).alias("is_contract"),
        "linha",
        "codigo_projeto",
        "unidade",
        parse_date("data_contrato").alias("day"),
    )
    filings = read_feed(spark, feeds, "pedidos_pi").selectExpr(
        "false", "linha", "codigo_projeto", "NULL", "data_pedido"
    )
    events = contracts.union(filings).dropna(subset=["codigo_projeto", "day"])
    writer = events.writeStream.foreachBatch(
        lambda batch_df, batch_id: match_batch(batch_df, batch_id, folder)
    )
    return [start(writer, folder, "first_year_filings")]


def first_year_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Read all contract-filing pairs matched so far."""
    return spark.read.parquet(f"{folder}/first_year_filings").drop("batch")


def stream_project_filings(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay contracts and filings together, and return each filing made in its project's first year."""
    arrival_order = {"portfolio": "linha", "pedidos_pi": "linha"}
    return first_year_filings(
        spark, replay(spark, data_dir, arrival_order, start_project_filings, batches)
    )
