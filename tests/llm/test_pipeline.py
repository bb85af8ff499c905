from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quartermill.llm import queries
from quartermill.llm.__main__ import main
from quartermill.llm.documents import read_corpus_table
from quartermill.llm.quality_classifier import extract_document_features
from quartermill.storage import stage
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import bag

QUERIES = [*queries.JOBS, corpus_pipeline.run]


@pytest.fixture(scope="module")
def empty_corpus(spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for table_name in ("documents", "labels", "embeddings", "conversations"):
        read_corpus_table(spark, small_dir, table_name).limit(0).write.parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    stage_dfs = [read_corpus_table(spark, medium_dir)]
    for _, apply_stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(stage(apply_stage(spark, stage_dfs[-1], medium_dir)))
    *filtered_dfs, deduped_df, packed_df = stage_dfs
    original, after_classifier, after_rules, after_near_dedup = [
        set(bag(df)) for df in filtered_dfs
    ]
    assert (
        original > after_classifier > after_rules > after_near_dedup
        and len(after_near_dedup) > len(original) / 2
    )

    assert (
        deduped_df.dtypes == stage_dfs[0].dtypes
        and deduped_df.filter(F.length("text") != F.col("n_chars")).isEmpty()
    )
    texts_before = {row[0]: row[1] for row in after_near_dedup}
    texts_after = dict(deduped_df.select("doc_id", "text").collect())
    assert (
        0
        < sum(
            len(text) < len(texts_before[doc_id])
            for doc_id, text in texts_after.items()
        )
        < len(texts_after) / 4
    )
    assert bag(packed_df, "doc_id", "piece", "ids") == bag(
        queries.build_training_pieces(deduped_df), "doc_id", "piece", "ids"
    )


def test_removes_later_copies_of_short_passages_and_preserves_unique_documents(
    spark, small_dir
):
    passages = [" ".join(f"{letter}{n:03d}" for n in range(51)) for letter in "pqrs"]
    assert all(len(passage) < 400 for passage in passages)
    rows = [
        (
            n,
            f"{generate_text(n, 90)}{chr(65 + n)}{passages[n % 4]}{chr(65 + n)}{generate_text(50 + n, 90)}",
        )
        for n in range(20)
    ]
    unique_rows = [(100 + n, generate_text(100 + n, 300)) for n in range(20)]
    deduped_rows = [(n, text.replace(passages[n % 4], "")) for n, text in rows[4:]]
    result = corpus_pipeline.cut_repeated_strings(
        spark, documents(spark, rows + unique_rows), small_dir
    )
    assert bag(result, "doc_id", "text") == Counter(
        rows[:4] + deduped_rows + unique_rows
    )


def build_edge_case_expectations(spark, data_dir, stage_name):
    rows = [*EDGE_CASE_ROWS, (20, generate_text(20, 400_000))]
    if stage_name == "quality_classifier":
        model = queries.train_quality_model(
            documents(spark, rows), read_corpus_table(spark, data_dir, "labels")
        )
        scores = model.probabilities(
            extract_document_features(pa.array([text or "" for _, text in rows]))
        )
        return rows, [row for row, score in zip(rows, scores) if score >= 0.7]
    if stage_name == "quality_rules":
        return rows, [
            (doc_id, text) for doc_id, text in rows if len(set(split_words(text))) >= 50
        ]
    if stage_name == "simhash_near_dedup":
        return rows, {
            row
            for row in rows
            if row[0] == 1 or (split_words(row[1]) and row[0] != 2**63 - 1)
        }
    return rows, [
        (doc_id, {7: "echo ", 8: "x"}.get(doc_id, text))
        for doc_id, text in rows
        if doc_id != 2**63 - 1
    ]


@pytest.fixture(scope="module")
def all_labelled_good(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("labels")
    spark.range(30).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.PIPELINE_STAGES[:-1])
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, all_labelled_good, name, apply_stage
):
    rows, expected = build_edge_case_expectations(spark, all_labelled_good, name)
    docs = documents(spark, rows)
    result = apply_stage(spark, docs, all_labelled_good)
    assert result.dtypes == docs.dtypes
    assert expected and bag(result) == bag(documents(spark, list(expected)))


def test_packs_all_edge_case_rows(spark, small_dir):
    docs = documents(spark, EDGE_CASE_ROWS)
    packed_df = stage(corpus_pipeline.pack_sequences(spark, docs, small_dir))
    assert bag(packed_df.filter("piece = 0"), "doc_id") == bag(docs, "doc_id")
    assert bag(packed_df, "doc_id", "piece", "ids") == bag(
        queries.build_training_pieces(docs), "doc_id", "piece", "ids"
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length"), F.max(F.col("offset") + F.col("length"))
    )
    assert all(
        num_tokens == end_offset <= queries.SEQUENCE_TOKENS
        for _, num_tokens, end_offset in sequences.collect()
    )


def test_cli_writes_result_to_parquet(spark, small_dir, tmp_path):
    main(["quality_scores", small_dir, f"{tmp_path}/scores"])
    assert bag(spark.read.parquet(f"{tmp_path}/scores"), "doc_id") == bag(
        read_corpus_table(spark, small_dir), "doc_id"
    )
