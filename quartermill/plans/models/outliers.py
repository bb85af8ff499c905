"""Detect outlier projects for review before publication."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.money import ratio, row_total
from quartermill.operators.joins import lookup
from quartermill.operators.skew import HotKeys, is_small
from quartermill.plans import entities
from quartermill.session import run_concurrently
from quartermill.sources.schemas import AMOUNT_COLUMNS
from quartermill.sources.tables import read_table
from quartermill.storage import stage

# Peer groups in fallback order: each project is compared with the first group that has enough projects.
PEER_GROUPS = {
    "unit_and_technology": ["unidade", "tecnologia_habilitadora"],
    "technology": ["tecnologia_habilitadora"],
    "portfolio": [],
}
MIN_PEERS = 30

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
# Lower bound on the spread, so small deviations from near-identical peers do not get extreme scores.
_MIN_SPREAD = 0.02


def _unpivot_measures(projects: DataFrame) -> DataFrame:
    """Unpivot to one row per project and non-null measure. ``scaled`` log-scales sizes, which vary multiplicatively."""
    project_total = row_total(*AMOUNT_COLUMNS)
    sizes = {
        "total_value": project_total,
        "funding": F.col("valor_fomento"),
        "duration_days": F.datediff("data_termino", "data_contrato"),
    }
    shares = {
        "funder_share": ratio("valor_fomento", project_total),
        "company_share": ratio("valor_empresa", project_total),
    }
    values = [
        measure.cast("double").alias(name) for name, measure in (sizes | shares).items()
    ]
    signed_log = F.signum("value") * F.log1p(F.abs("value"))
    return (
        projects.unpivot(
            ["codigo_projeto", "unidade", "tecnologia_habilitadora"],
            values,
            "measure",
            "value",
        )
        .filter("value IS NOT NULL")
        .withColumn(
            "scaled",
            F.when(F.col("measure").isin(*sizes), signed_log).otherwise(F.col("value")),
        )
    )


def _compute_peer_quartiles(
    measures: DataFrame, level: str, min_peers: int
) -> DataFrame:
    """Compute each measure's quartiles at one ``PEER_GROUPS`` level, for groups of at least ``min_peers`` projects."""
    stats_struct = F.struct(
        F.lit(level).alias("peer_group"),
        F.count("*").alias("peer_count"),
        F.percentile_approx("value", 0.5, 1_000).alias("peer_median"),
        F.percentile_approx("scaled", [0.25, 0.5, 0.75], 1_000).alias("quartiles"),
    )
    peer_stats = measures.groupBy("measure", *PEER_GROUPS[level]).agg(
        stats_struct.alias(level)
    )
    return peer_stats.filter(f"{level}.peer_count >= {min_peers}")


def _robust_z_score(quartiles: Column) -> Column:
    spread = F.greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA, F.lit(_MIN_SPREAD)
    )
    return (F.col("scaled") - quartiles[1]) / spread


def unusual_projects(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 5.0,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Flag amounts, funding shares and durations that are outliers for the project's unit and technology.

    Returns one row per project and outlying measure. ``score`` is a robust z-score: the signed distance from the
    peer median in standard deviations, estimated from the IQR so that outliers cannot inflate the spread.
    """
    measures = stage(
        _unpivot_measures(entities.projects(read_table(spark, data_dir, "portfolio"))),
        "measures",
    )
    stats_per_level = run_concurrently(
        spark,
        *[
            partial(stage, _compute_peer_quartiles(measures, level, min_peers), "norms")
            for level in PEER_GROUPS
        ],
    )
    joined_df = measures
    for group_keys, peer_stats in zip(PEER_GROUPS.values(), stats_per_level):
        join_keys = [*group_keys, "measure"]
        hot_keys = (
            HotKeys() if is_small(peer_stats) else HotKeys.of(measures, join_keys[0])
        )
        joined_df = lookup(
            joined_df, peer_stats, join_keys, null_safe=True, hot=hot_keys
        )
    return (
        joined_df.withColumn("norm", F.coalesce(*PEER_GROUPS))
        .select(
            *measures.drop("scaled").columns,
            "norm.peer_group",
            "norm.peer_count",
            "norm.peer_median",
            _robust_z_score(F.col("norm.quartiles")).alias("score"),
        )
        .filter(F.abs("score") >= threshold)
    )
