"""Tests for the project-bucketed and date-partitioned input stores, and for persisted company counts."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quartermill.definitions import build_job_sql
from quartermill.period import CURRENT_PERIOD, quarter_of
from quartermill.plans.indicators.reach import CompanyReachStore
from quartermill.plans.reports.basis import ReportBasis
from quartermill.plans.reports.quarterly import PROJECT_REPORT
from quartermill.plans.revisions.arrivals import filter_by_arrival_date, read_arrivals
from quartermill.plans.stores.by_date import PortfolioByDate
from quartermill.plans.stores.by_project import (
    PROJECT_TABLES,
    open_project_store,
    summarize_projects,
)
from quartermill.session import literal_table, setting
from quartermill.sinks.bucketed import BucketedTables
from quartermill.sources.tables import read_inputs
from tests.support import assert_matches_sql, bag, get_file_mtimes, final_plan


def test_appended_bucketed_tables_join_without_shuffle_in_new_catalog(
    spark, messy_dir, tmp_path, as_if_large
):
    tables = read_arrivals(spark, messy_dir, *PROJECT_TABLES)
    cutoff = date(2024, 7, 1)
    store = open_project_store(spark, str(tmp_path), buckets=5)
    late = filter_by_arrival_date(tables, since=cutoff)
    store.append("early", filter_by_arrival_date(tables, before=cutoff))
    with pytest.raises(Exception, match="stopped"):
        store.append(
            "late",
            {
                **late,
                "pedidos_pi": late["pedidos_pi"].filter(
                    F.raise_error("stopped").isNull()
                ),
            },
        )
    for _ in range(2):
        store.append("late", late)

    reopened = BucketedTables(
        spark, str(tmp_path), "codigo_projeto", database="a_later_catalog"
    )
    portfolio, links, _ = stored_dfs = reopened.read(*PROJECT_TABLES)
    assert list(map(bag, stored_dfs)) == list(map(bag, tables.values()))
    assert "Exchange" not in final_plan(
        links.join(portfolio, "codigo_projeto")
    ) + final_plan(summarize_projects(reopened))
    assert_matches_sql(
        summarize_projects(reopened),
        messy_dir,
        build_job_sql("colocated_project_store"),
    )
    for path in tmp_path.rglob("*.parquet"):
        project_codes = (
            pq.ParquetFile(path).read()["codigo_projeto"].drop_null().to_pylist()
        )
        assert project_codes == sorted(project_codes)


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS code", "uuid() AS id"
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "150k"):
        BucketedTables(spark, str(tmp_path), "code", buckets=16).append(
            "all", {"t": df}
        )
    hot_counts = [
        pq.ParquetFile(path).read()["code"].to_pylist().count("hot")
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(hot_counts) == 10_000 and max(hot_counts) < 4_000


def test_date_range_read_prunes_quarter_partitions(spark, messy_dir, tmp_path):
    inputs = read_inputs(spark, messy_dir)
    store = PortfolioByDate(spark, str(tmp_path))
    is_late = F.col("data_contrato").eqNullSafe("1/7/2024")
    store.add("early", inputs.portfolio.filter(~is_late))
    initial_mtimes = get_file_mtimes(tmp_path)
    for _ in range(2):
        store.add("late", inputs.portfolio.filter(is_late))

    def read_file_quarters(paths):
        dates = (
            pq.ParquetFile(str(path).removeprefix("file://"))
            .read()["data_contrato"]
            .to_pylist()
            for path in paths
        )
        return [{day and quarter_of(day) for day in file_dates} for file_dates in dates]

    new_files = [
        path
        for path in get_file_mtimes(tmp_path).keys() - initial_mtimes.keys()
        if path.suffix == ".parquet"
    ]
    assert initial_mtimes.items() <= get_file_mtimes(
        tmp_path
    ).items() and read_file_quarters(new_files) == [{"202409"}]
    assert all(
        len(quarters) == 1
        for quarters in read_file_quarters(tmp_path.rglob("*.parquet"))
    )
    assert bag(store.between().union(store.undated()), "linha") == bag(
        inputs.portfolio, "linha"
    )

    range_df = store.between(date(2024, 6, 30), date(2024, 7, 1))
    assert set().union(*read_file_quarters(range_df.inputFiles())) == {
        "202406",
        "202409",
    }
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(data_contrato", final_plan(range_df)
    )
    basis = ReportBasis(
        replace(inputs, portfolio=store.for_reports(CURRENT_PERIOD)), CURRENT_PERIOD
    )
    assert_matches_sql(
        PROJECT_REPORT.build(basis), messy_dir, build_job_sql("project_report")
    )


def test_company_counts_update_incrementally_and_reflect_restated_quarter(
    spark, tmp_path
):
    rng = Random(0)
    periods = ["202312", "202403", "202406"]

    def make_partnerships(count, start_date, num_days):
        units = [None, "a", "a", "b", "rare"]
        companies = [None, *map(str, range(300))]
        return [
            (
                rng.choice(units),
                rng.choice(companies),
                start_date + timedelta(rng.randrange(num_days)),
            )
            for _ in range(count)
        ]

    def make_df(rows):
        return literal_table(
            spark, rows, "unidade string, cnpj string, data_contrato date"
        )

    history = make_partnerships(300, date(2022, 1, 1), 730)
    q2 = make_partnerships(90, date(2024, 4, 1), 91)
    q1_draft, q1 = (make_partnerships(90, date(2024, 1, 1), 91) for _ in range(2))
    store = CompanyReachStore(spark, str(tmp_path))
    store.start(make_df(history), "202312")
    with pytest.raises(ValueError, match="before 202403"):
        store.add(make_df(q2), "202406")
    for rows, period in [(q1_draft, "202403"), (q2 * 2, "202406"), (q1 + q2, "202403")]:
        store.add(make_df(rows), period)

    expected = Counter()
    for period in periods:
        for level, unit in [
            ("all", None),
            ("unit", "a"),
            ("unit", "b"),
            ("unit", "rare"),
        ]:
            seen = [
                (quarter_of(day), cnpj)
                for row_unit, cnpj, day in history + q1 + q2
                if unit in (None, row_unit)
            ]
            current, trailing_year, prior = (
                {
                    cnpj
                    for quarter, cnpj in seen
                    if cnpj and min_offset <= int(quarter) - int(period) <= max_offset
                }
                for min_offset, max_offset in [(0, 0), (-99, 0), (-9999, -1)]
            )
            expected[
                period,
                level,
                unit,
                len(current),
                len(trailing_year),
                len(current | prior),
                len(current - prior),
            ] += 1
    assert bag(store.counts(periods)) == expected
