"""Jobs that run each corpus operator with production parameters on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm.boosting import BoostedTrees
from quartermill.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
)
from quartermill.llm.documents import read_corpus_table
from quartermill.llm.embedding_dedup import cluster_embeddings
from quartermill.llm.hard_negatives import mine_hard_negatives
from quartermill.llm.language_id import identify_languages, train_language_filters
from quartermill.llm.language_model import score_texts, train_language_model
from quartermill.llm.packing import split_into_pieces, pack
from quartermill.llm.paragraph_dedup import MATCH_TYPES, remove_repeated_passages
from quartermill.llm.quality_classifier import score_quality, train_classifier
from quartermill.llm.quality_rules import evaluate_quality_rules
from quartermill.llm.sentence_pieces import encode_pieces
from quartermill.llm.simhash import cluster_by_simhash
from quartermill.llm.suffix_dedup import remove_repeated_substrings
from quartermill.llm.token_files import read_tokens, write_tokens
from quartermill.llm.tokens import resolve_tokenizer_path
from quartermill.storage import output_folder

SEQUENCE_TOKENS = 2_048


def held_out(num_folds: int, fold: int = 2) -> Column:
    """Flag documents in the holdout fold, assigned by a checksum of ``doc_id``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Train a quality classifier on three quarters of the labels."""
    return train_classifier(docs, labels.filter(~held_out(4)))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with byte-level BPE, append end id 0, and split into checksummed pieces that fit a sequence."""
    pieces = split_into_pieces(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        SEQUENCE_TOKENS,
        end_id=0,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def perplexity_scores(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Score every document with a Kneser-Ney trigram model trained on six sevenths of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    model = train_language_model(
        docs.filter(~held_out(7)), f"{output_folder(spark, destination)}/language_model"
    )
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 400-byte substring that occurs more than once."""
    return remove_repeated_substrings(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the threshold."""
    docs = read_corpus_table(spark, data_dir)
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(4), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return the position of each piece."""
    return pack(
        build_training_pieces(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as range-coded token files, then read them back and summarize each document."""
    tokens_dir = f"{output_folder(spark, destination)}/tokens"
    write_tokens(
        read_corpus_table(spark, data_dir),
        tokens_dir,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        1,
    )
    return read_tokens(spark, tokens_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "round_trip"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings into connected components, linking pairs with a cosine similarity of at least 0.9."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they pass the thresholds for its language and source."""
    return evaluate_quality_rules(read_corpus_table(spark, data_dir))


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate paragraphs and passages from the documents, keeping the first occurrence."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_repeated",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "n_repeated_lines",
        *[
            f"repeated_bytes['{match_type}'] AS {match_type}_bytes"
            for match_type in MATCH_TYPES
        ],
        "cluster_ids",
        "text",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and cluster, linking fingerprints within Hamming distance 2."""
    return cluster_by_simhash(read_corpus_table(spark, data_dir))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's error counts and its messages after the minimum-cost repair."""
    return repair_conversations(read_corpus_table(spark, data_dir, "conversations"))


def repaired_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations after the minimum-cost repair, with one consecutively numbered row per message."""
    return explode_repaired_turns(repaired_conversations(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with n-gram filters trained on two thirds of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = held_out(3, fold=1)
    filters = train_language_filters(docs.filter(~is_held_out))
    return identify_languages(docs, filters).select(
        "doc_id", is_held_out, "lang_pred", "score", "runner_up", "margin"
    )


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives from all embeddings, using those with an id divisible by 100 as anchors."""
    return mine_hard_negatives(embeddings, is_anchor=F.col("vec_id") % 100 == 0)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return triples of an anchor, a close positive (same label) and a nearly as close negative (different label)."""
    return build_training_triples(read_corpus_table(spark, data_dir, "embeddings"))


JOBS = (
    perplexity_scores,
    repeated_bytes,
    quality_scores,
    packed_pieces,
    stored_tokens,
    sentence_piece_ids,
    embedding_duplicates,
    quality_verdicts,
    repeated_paragraphs,
    simhash_duplicates,
    repaired_conversations,
    repaired_messages,
    predicted_languages,
    hard_negatives,
)
