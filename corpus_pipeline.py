"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage except the last
preserves its input columns, regardless of their names. All stages return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm.documents import read_corpus_table
from quartermill.llm.packing import pack
from quartermill.llm.quality_classifier import drop_low_quality
from quartermill.llm.quality_rules import drop_rule_violations
from quartermill.llm.queries import (
    SEQUENCE_TOKENS,
    train_quality_model,
    build_training_pieces,
)
from quartermill.llm.runtime import stage
from quartermill.llm.simhash import drop_near_duplicates
from quartermill.llm.suffix_dedup import remove_repeated_substrings

# The size of 50 three-letter words, so repeats of over 50 words are detected unless the words are unusually short.
PASSAGE_BYTES = 200


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table in ``sf_dir``.

    Scores depend only on the full text, so duplicate rows get the same result and null IDs have no effect. Null text
    is scored as an empty string, and rows scoring exactly the threshold are kept.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_usual_statistics(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts count as too short, and long texts are not truncated. A null language or source forms its own
    group, outlier bounds are inclusive of valid values, and duplicate rows are kept or dropped together.
    """
    return drop_rule_violations(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the lowest ID (nulls last), with duplicate rows reduced to one.

    Null, empty and wordless texts form a single cluster. Fingerprints cover the full text, regardless of length.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents that become empty.

    Occurrences are ordered by ID (nulls last) and position, so near-duplicates do not erase each other. Rows with the
    same ID and text get the same result. Null, empty and short texts are unchanged, and long texts are searched in
    full. The ``n_chars`` column is recomputed if present.
    """
    deduped = remove_repeated_substrings(
        docs.select("doc_id", "text", F.struct("*").alias("row")),
        PASSAGE_BYTES,
        keep_first=True,
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        deduped.filter("n_removed = 0 OR text != ''")
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ``ids`` and its position in a packed sequence.

    All rows are packed, including duplicates and regardless of ID; other columns are ignored. Null or empty text yields
    only the end token, long text is split into chunks, and chunks of equal length are interchangeable.
    """
    return pack(build_training_pieces(docs), SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_usual_statistics),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_strings),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, apply_stage in PIPELINE_STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir), name)
    return docs
