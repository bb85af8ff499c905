"""Tests for portfolio upserts, revision history and row validation."""

from __future__ import annotations

from quartermill.definitions import build_job_sql
from quartermill.plans.quality.validation import portfolio_validation
from quartermill.plans.revisions.current import portfolio_upsert
from quartermill.plans.revisions.history import build_history
from quartermill.sources.tables import read_table, read_tables
from tests.support import assert_matches_sql, bag


def test_upsert_and_quarantine_are_idempotent_and_order_independent(
    spark, messy_dir, tmp_path
):
    result_df = portfolio_upsert(
        spark,
        messy_dir,
        str(tmp_path),
        batch_order=["after", "before", "after", "during"],
    )
    assert_matches_sql(result_df, messy_dir, build_job_sql("portfolio_upsert"))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("batch")
    assert_matches_sql(
        quarantine_df, messy_dir, "FROM portfolio_revisoes WHERE codigo_projeto IS NULL"
    )


def test_history_matches_sql_for_skewed_projects(spark, messy_dir):
    history_df = build_history(
        *read_tables(spark, messy_dir, "portfolio", "portfolio_revisoes"), hot_rows=2
    )
    assert_matches_sql(history_df, messy_dir, build_job_sql("portfolio_history"))


def test_each_portfolio_row_is_either_clean_or_quarantined_unchanged(
    spark, small_dir, tmp_path
):
    portfolio_df = read_table(spark, small_dir, "portfolio")
    portfolio_validation(spark, small_dir, str(tmp_path))
    clean_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/portfolio_{name}")
        for name in ("clean", "quarantine")
    )
    assert bag(clean_df, "linha") + bag(quarantine_df, "linha") == bag(
        portfolio_df, "linha"
    )
    assert bag(quarantine_df.drop("reasons")) < bag(portfolio_df)
    assert dict(clean_df.dtypes)["data_contrato"] == "date"
