"""Text models on project titles: technology classification and topic clustering."""

from __future__ import annotations

import unicodedata
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions import ColumnOrName
from quartermill.functions.text import strip_accents
from quartermill.operators.ranking import get_top_n_rows
from quartermill.operators.skew import HotKeys, is_small, salted_join
from quartermill.plans import entities
from quartermill.plans.models import UNBOUNDED_MAX_ITER
from quartermill.session import literal_table
from quartermill.sources.tables import read_table
from quartermill.storage import stage, stage_with_count

SMOOTHING = 0.1
TOPIC_BUCKETS = 1 << 15
TERMS_PER_TOPIC = 6

# Sum log weights as decimals so that predictions do not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(15,12)"
_TOPIC_SCHEMA = "topic_no int, top_terms string, contract_year int, project_count bigint, topic_share double"


def tokenize_title(title: ColumnOrName) -> Column:
    """Split a title into distinct lowercase tokens with accents removed."""
    normalized = F.lower(strip_accents(F.coalesce(title, F.lit(""))))
    return F.array_distinct(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _explode_tokens() -> Column:
    """Explode each title's tokens, adding an empty sentinel token that joins to the class priors."""
    return F.explode(F.array_append("words", "")).alias("word")


def _fit_naive_bayes(training: DataFrame) -> DataFrame:
    """Fit naive Bayes as a DataFrame with one row per observed word-label pair, so model size is not limited.

    The sentinel row scores every word of a title as unseen; each observed word's weight corrects for that baseline.
    """
    tokens = training.select(F.col("given_label").alias("label"), _explode_tokens())
    counts = stage(tokens.groupBy("word", "label").count(), "word-counts")
    smoothing_mass = SMOOTHING * counts.select("word").distinct().count()
    is_sentinel = F.col("word") == ""
    title_count = F.sum(F.when(is_sentinel, F.col("count")))
    priors = counts.groupBy(F.lit("").alias("word"), "label").agg(
        F.log(title_count).cast(_EXACT_DECIMAL_TYPE).alias("weight"),
        F.log(SMOOTHING / (F.sum("count") - title_count + smoothing_mass))
        .cast(_EXACT_DECIMAL_TYPE)
        .alias("weight_per_word"),
    )
    word_weights = counts.filter(~is_sentinel).select(
        "word",
        "label",
        F.log1p(F.col("count") / SMOOTHING).cast(_EXACT_DECIMAL_TYPE),
        F.lit(0),
    )
    return stage(priors.union(word_weights), "word-weights")


def technology_classifier(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the technology of each project outside the training set from its title, using naive Bayes.

    ``given_label`` is the project's actual label, for comparison; ``confidence`` is the predicted probability.
    """
    is_training = F.isnotnull("given_label") & (F.col("data_contrato") < train_before)
    projects = stage(
        entities.projects(read_table(spark, data_dir, "portfolio"))
        .withColumnRenamed("tecnologia_habilitadora", "given_label")
        .select(
            "codigo_projeto",
            "given_label",
            tokenize_title("titulo_publico").alias("words"),
            is_training.alias("trains"),
        ),
        "titles",
    )
    holdout = projects.filter("trains IS NOT TRUE")
    weights = _fit_naive_bayes(projects.filter("trains"))
    tokens = holdout.select(
        "codigo_projeto", F.size("words").alias("length"), _explode_tokens()
    )
    hot_keys = HotKeys() if is_small(weights) else HotKeys.of(tokens, "word")
    odds = F.exp(
        F.col("score") - F.max("score").over(Window.partitionBy("codigo_projeto"))
    ).cast(_EXACT_DECIMAL_TYPE)
    predictions = (
        salted_join(tokens, weights, "word", hot_keys)
        .groupBy("codigo_projeto", "label")
        .agg(F.expr("sum(weight + length * weight_per_word) AS score"))
        .withColumn("odds", odds)
        .groupBy("codigo_projeto")
        .agg(
            F.min_by("label", F.struct(-F.col("score"), "label")).alias(
                "predicted_label"
            ),
            (1 / F.sum("odds").cast("double")).alias("confidence"),
        )
    )
    return holdout.select("codigo_projeto", "given_label").join(
        predictions, "codigo_projeto", "left"
    )


def _top_terms(assignments: DataFrame, title_count: int) -> DataFrame:
    """Return each topic's ``top_terms``, ranking all of its words by TF-IDF."""
    counts = (
        assignments.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    idf = F.log((title_count + 1) / F.sum("count").over(Window.partitionBy("word")))
    weighted = counts.withColumn("weight", F.col("count") * idf)
    top_terms = get_top_n_rows(
        weighted, ["topic"], [F.desc("weight"), "word"], TERMS_PER_TOPIC, "rank"
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_terms.groupBy("topic").agg(
        F.array_join(sorted_terms, ", ").alias("top_terms")
    )


def title_topics(spark: SparkSession, data_dir: str, topics: int = 12) -> DataFrame:
    """Cluster project titles into topics and count them by contract year.

    Titles are too short for a topic mixture, so each is assigned one topic by k-means with cosine distance
    on hashed TF-IDF vectors. Returns one row per topic and contract year with at least one project.
    ``top_terms`` describes the topic and ``topic_share`` is its share of that year's titles.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("portuguese")
    ascii_stop_words = [
        unicodedata.normalize("NFD", word).encode("ascii", "ignore").decode()
        for word in stop_words
    ]
    tokenized = entities.projects(read_table(spark, data_dir, "portfolio")).select(
        F.year("data_contrato").alias("contract_year"),
        tokenize_title("titulo_publico").alias("all_words"),
    )
    filtered = StopWordsRemover(
        inputCol="all_words", outputCol="words", stopWords=ascii_stop_words
    ).transform(tokenized)
    titles, title_count = stage_with_count(
        filtered.drop("all_words"), "titles", where=F.size("words") > 0
    )
    if not title_count:
        return literal_table(spark, [], _TOPIC_SCHEMA)
    # Cosine distance needs non-zero vectors, so add a tiny constant feature in case all of a title's weights are zero.
    titles = titles.filter(F.size("words") > 0).withColumn("floor", F.lit(1e-9))
    kmeans = KMeans(
        k=topics,
        maxIter=UNBOUNDED_MAX_ITER,
        distanceMeasure="cosine",
        solver="row",
        seed=0,
    )
    pipeline_stages = [
        HashingTF(inputCol="words", outputCol="present", numFeatures=TOPIC_BUCKETS),
        IDF(inputCol="present", outputCol="weighted"),
        VectorAssembler(inputCols=["weighted", "floor"], outputCol="features"),
        kmeans.setPredictionCol("topic"),
    ]
    predictions = Pipeline(stages=pipeline_stages).fit(titles).transform(titles)
    assignments = stage(predictions.select("topic", "contract_year", "words"), "topics")
    yearly_total = F.sum("project_count").over(Window.partitionBy("contract_year"))
    return (
        assignments.groupBy("topic", "contract_year")
        .agg(F.count("*").alias("project_count"))
        .withColumn("topic_share", F.col("project_count") / yearly_total)
        .join(_top_terms(assignments, title_count), "topic")
        .selectExpr(
            "topic + 1 AS topic_no",
            "top_terms",
            "contract_year",
            "project_count",
            "topic_share",
        )
    )
