"""Project-level predictions: filing propensity and company contribution imputation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.operators.joins import lookup
from quartermill.operators.skew import HotKeys
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans import entities
from quartermill.plans.models import UNBOUNDED_MAX_ITER
from quartermill.sources.tables import read_table, read_tables
from quartermill.storage import stage

FILING_WINDOW_DAYS = 730
# Smoothing weight: the pseudo-count of projects used to shrink each group's filing rate towards the overall rate.
PRIOR_PROJECTS = 10
RATE_GROUPS = ("unidade", "tecnologia_habilitadora")

# Amount columns used to estimate the company contribution, most predictive first.
ANCHOR_AMOUNTS = ("valor_fomento", "valor_unidade", "valor_parceiro")


def _with_target_encoding(
    projects: DataFrame, group_columns: Sequence[str], base_rate: float
) -> DataFrame:
    """Add ``GROUP_rate``, each group's smoothed training filing rate, computed leave-one-out to avoid label leakage."""
    encoded_df = projects
    train_df = projects.filter("label IS NOT NULL")
    label = F.col("label")
    for column in group_columns:
        group_stats = train_df.groupBy(column).agg(
            F.sum("label").alias("successes"), F.count("*").alias("trials")
        )
        successes = (
            F.zeroifnull("successes") - F.zeroifnull(label) + PRIOR_PROJECTS * base_rate
        )
        trials = F.zeroifnull("trials") - label.isNotNull().cast("int") + PRIOR_PROJECTS
        encoded_df = lookup(
            encoded_df,
            group_stats,
            [column],
            null_safe=True,
            hot=HotKeys.of(projects, column),
        )
        encoded_df = encoded_df.withColumn(f"{column}_rate", successes / trials).drop(
            "successes", "trials"
        )
    return encoded_df


def _fit_probability_column(train_df: DataFrame, features: Sequence[str]) -> Column:
    """Fit a logistic regression on ``label`` and return a probability expression, so executors need no model."""
    vectors = train_df.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(maxIter=UNBOUNDED_MAX_ITER, regParam=0.01, tol=1e-4).fit(
        vectors
    )
    log_odds = sum(
        (
            F.col(name) * float(weight)
            for name, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + F.exp(-log_odds))


def filing_propensity(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2021, 1, 1),
    period: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Predict the probability of a filing within two years for each project contracted on or after ``train_before``.

    Uses logistic regression on project size, duration, and the historical filing rates of its unit and
    technology. ``filed`` is the actual outcome, set only if the two-year window closed before the end of the period.
    """
    portfolio, filings = read_tables(spark, data_dir, "portfolio", "pedidos_pi")
    contracted = entities.contracted_projects(portfolio, period)
    filed_projects = (
        filings.select("codigo_projeto", "data_pedido")
        .distinct()
        .join(contracted, "codigo_projeto")
        .filter(
            F.datediff("data_pedido", "data_contrato").between(0, FILING_WINDOW_DAYS)
        )
        .selectExpr("codigo_projeto", "true AS succeeded")
        .distinct()
    )
    has_filing = F.isnotnull("succeeded")
    projects = stage(
        contracted.join(filed_projects, "codigo_projeto", "left").select(
            "codigo_projeto",
            *RATE_GROUPS,
            F.log("valor_fomento").alias("size"),
            F.log(F.datediff("data_termino", "data_contrato")).alias("length"),
            F.when(
                F.col("data_contrato") < train_before, has_filing.cast("double")
            ).alias("label"),
            F.when(
                F.date_add("data_contrato", FILING_WINDOW_DAYS) < period.last_day,
                has_filing,
            ).alias("filed"),
        ),
        "projects",
    )
    base_rate, mean_size, mean_length = (
        projects.filter("label IS NOT NULL")
        .agg(F.avg("label"), F.avg("size"), F.avg("length"))
        .first()
    )
    if base_rate in (None, 0, 1):
        scored_df = projects.withColumn("chance", F.lit(base_rate).cast("double"))
    else:
        fill_values = {"size": mean_size or 0.0, "length": mean_length or 0.0}
        features_df = _with_target_encoding(projects, RATE_GROUPS, base_rate).fillna(
            fill_values
        )
        features = [*fill_values, *[f"{column}_rate" for column in RATE_GROUPS]]
        scored_df = features_df.withColumn(
            "chance",
            _fit_probability_column(features_df.filter("label IS NOT NULL"), features),
        )
    return scored_df.filter("label IS NULL").selectExpr(
        "codigo_projeto", "filed", "chance AS probability"
    )


def _positive_or_null(amount: str) -> Column:
    return F.when(F.col(amount) > 0, F.col(amount).cast("double"))


def amount_imputation(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Impute missing company contributions, and estimate those of recent projects for validation.

    Contributions are agreed in proportion to the other amounts. The estimate is the project's first
    usable anchor amount times the median contribution-to-anchor ratio, which is robust to outliers.
    Falls back to the median contribution if no anchor is usable.
    """
    projects = entities.projects(read_table(spark, data_dir, "portfolio"))
    anchors = [*map(_positive_or_null, ANCHOR_AMOUNTS), F.lit(1.0)]
    is_training = F.col("data_contrato") < train_before
    median_ratios = projects.filter(is_training).agg(
        F.array(
            *[
                F.percentile_approx(
                    _positive_or_null("valor_empresa") / anchor, 0.5, 1_000
                )
                for anchor in anchors
            ]
        )
    )
    estimate = F.coalesce(
        *[
            anchor * F.lit(ratio)
            for anchor, ratio in zip(anchors, median_ratios.first()[0])
        ]
    )
    projects_to_score = projects.filter(F.isnull("valor_empresa") | ~is_training)
    return projects_to_score.select(
        "codigo_projeto", "valor_empresa", estimate.alias("estimate")
    )
