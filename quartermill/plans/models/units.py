"""Research unit segmentation and unit recommendations for companies."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.operators.aggregates import group_by_non_null_key
from quartermill.operators.graph import to_undirected
from quartermill.operators.joins import lookup
from quartermill.operators.ordering import with_group_row_number, with_global_row_number
from quartermill.operators.ranking import get_top_n_rows
from quartermill.operators.skew import HotKeys, salted_join
from quartermill.plans import entities
from quartermill.plans.models import UNBOUNDED_MAX_ITER
from quartermill.session import run_concurrently
from quartermill.sources.tables import read_table, read_tables
from quartermill.storage import stage, stage_with_count

CLUSTERING_STARTS = 4


def _technology_shares(projects: DataFrame, min_projects: int) -> DataFrame:
    """Return ``project_count`` and ``share`` by ``technology`` for each unit with enough labelled projects."""
    labelled = projects.withColumnRenamed("tecnologia_habilitadora", "technology")
    counts = stage(
        group_by_non_null_key(labelled, "unidade", "technology").count(),
        "technology-counts",
    )
    totals = counts.groupBy("unidade").agg(F.sum("count").alias("project_count"))
    eligible = totals.filter(F.col("project_count") >= min_projects)
    shares = salted_join(counts, eligible, "unidade", HotKeys.of(counts, "unidade"))
    return stage(
        shares.withColumn("share", F.expr("count / project_count")).drop("count"),
        "shares",
    )


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse MLlib vector from sorted ``index`` and ``share`` entries, via JSON to avoid a UDF."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": entries["index"],
        "values": entries["share"],
    }
    vector = F.struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    )["vector"]


def _centroid_distances(shares: DataFrame) -> DataFrame:
    """Compute each unit's Euclidean distance to its segment centroid from shares labelled with ``segment_no``."""
    sizes = shares.groupBy("segment_no").agg(F.count_distinct("unidade").alias("units"))
    sums = shares.groupBy("segment_no", "technology").agg(
        F.sum("share").alias("shares")
    )
    centroids = sums.join(F.broadcast(sizes), "segment_no").withColumn(
        "mean", F.expr("shares / units")
    )
    norms = centroids.groupBy("segment_no").agg(
        F.expr("sum(mean * mean) AS norm"), F.expr("count(*) AS technologies")
    )
    # A technology that a unit does not use has an implicit share of zero, so it contributes the squared mean.
    unused_term = "if(count(*) = technologies, 0, greatest(norm - sum(mean * mean), 0))"
    return (
        lookup(
            shares,
            centroids,
            ["technology", "segment_no"],
            hot=HotKeys.of(shares, "technology"),
        )
        .join(F.broadcast(norms), "segment_no")
        .groupBy("unidade", "project_count", "segment_no", "norm", "technologies")
        .agg(
            F.expr(
                f"sqrt(sum(pow(share - mean, 2)) + {unused_term}) AS centre_distance"
            )
        )
        .drop("norm", "technologies")
    )


def unit_segments(
    spark: SparkSession, data_dir: str, segments: int = 8, min_projects: int = 5
) -> DataFrame:
    """Cluster units by technology mix and return each unit's segment and distance to its centroid.

    Feature vectors are sparse to support any number of technologies. The lowest-cost of several k-means runs is kept.
    """
    shares = _technology_shares(
        entities.projects(read_table(spark, data_dir, "portfolio")), min_projects
    )
    technology_index = with_global_row_number(
        shares.select("technology").distinct(), ["technology"], "index"
    )
    technologies, technology_count = stage_with_count(technology_index, "technologies")
    if not technology_count:
        return shares.selectExpr(
            "unidade", "project_count", "1 AS segment_no", "0D AS centre_distance"
        )
    feature_vector = _sparse_vector(
        technology_count + 1, F.sort_array(F.collect_list(F.struct("index", "share")))
    )
    indexed = salted_join(
        shares, technologies, "technology", HotKeys.of(shares, "technology")
    )
    features = stage(
        indexed.groupBy("unidade").agg(feature_vector.alias("features")), "profiles"
    )
    # The default block solver fails when there are fewer distinct feature vectors than segments.
    make_kmeans = partial(KMeans, k=segments, maxIter=UNBOUNDED_MAX_ITER, solver="row")
    fit_tasks = [
        partial(make_kmeans(seed=seed).fit, features)
        for seed in range(CLUSTERING_STARTS)
    ]
    model = min(
        run_concurrently(spark, *fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    assignments = model.transform(features).selectExpr(
        "unidade", "prediction + 1 AS segment_no"
    )
    return _centroid_distances(
        stage(
            salted_join(shares, assignments, "unidade", HotKeys.of(shares, "unidade")),
            "segments",
        )
    )


def unit_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 1, 1),
    count: int = 5,
) -> DataFrame:
    """Recommend to each company ``count`` units that it has not worked with yet.

    A company's primary unit (``home``) is the one it has the most projects with; ties go to the less popular unit.
    The similarity of two units (``kinship``) is the number of companies that have one as their primary unit and
    also work with the other. Candidates are ranked by similarity to the primary unit, then by company count.
    For a company that has worked with ``n`` units, the top ``count`` candidates are within the first
    ``n + count`` of each ranking, so only those are fetched.
    """
    portfolio, links = read_tables(spark, data_dir, "portfolio", "projetos_empresas")
    training_projects = entities.projects(portfolio).filter(
        F.col("data_contrato") < train_before
    )
    history = stage(entities.Links(links).collaborations(training_projects), "history")
    company_counts = history.groupBy("unidade").count()
    popularity = with_global_row_number(
        company_counts, [F.desc("count"), "unidade"], "popularity"
    ).drop("count")
    hot_units = HotKeys.of(history, "unidade")
    primary_units = stage(
        salted_join(history, popularity, "unidade", hot_units)
        .groupBy("cnpj")
        .agg(
            F.max_by("unidade", F.struct("projects", "popularity")).alias("home"),
            F.count("*").alias("known"),
        ),
        "homes",
    )
    secondary_units = salted_join(
        history, primary_units, "cnpj", HotKeys.of(history, "cnpj")
    ).filter("unidade != home")
    cooccurrences = (
        to_undirected(
            secondary_units.selectExpr(
                "home AS node", "unidade AS neighbour", "1 AS weight"
            )
        )
        .groupBy(F.col("node").alias("home"), F.col("neighbour").alias("unidade"))
        .count()
    )
    similarities = stage(
        salted_join(cooccurrences, popularity, "unidade", hot_units), "kinship"
    )
    similar_units = with_group_row_number(
        similarities, ["home"], [F.desc("count"), "popularity"], "place"
    )
    ranks = primary_units.selectExpr(
        "cnpj", "home", f"explode(sequence(1, known + {count})) AS place"
    )
    by_similarity = lookup(
        ranks,
        similar_units,
        ["home", "place"],
        how="inner",
        hot=HotKeys.of(primary_units, "home"),
    )
    by_popularity = lookup(
        ranks,
        popularity,
        {"place": "popularity"},
        how="inner",
        hot=HotKeys.of(ranks, "place"),
    )
    candidates = (
        by_similarity.selectExpr("cnpj", "unidade", "popularity", "count AS kinship")
        .union(by_popularity.selectExpr("cnpj", "unidade", "popularity", "0"))
        .groupBy("cnpj", "unidade")
        .agg(F.max("kinship").alias("kinship"), F.max("popularity").alias("popularity"))
        .join(history, ["cnpj", "unidade"], "anti")
    )
    recommendations = get_top_n_rows(
        candidates, ["cnpj"], [F.desc("kinship"), "popularity"], count, "rec_rank"
    )
    return recommendations.select("cnpj", "rec_rank", "unidade")
