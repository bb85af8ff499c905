"""Tests for streaming jobs across restarts, crashes and different micro-batch boundaries."""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quartermill.cli import main
from quartermill.definitions import build_job_sql
from quartermill.period import CURRENT_PERIOD
from quartermill.session import literal_table, setting
from quartermill.sources.tables import read_table
from quartermill.streaming import filings, link_ingest, revisions, unit_figures
from quartermill.streaming.feeds import await_queries
from quartermill.streaming.keyed_table import KeyedTable
from tests.support import assert_matches_sql, bag, write_rows
from tests.workbook_files import make_landing_rows, make_workbook


@pytest.fixture
def run_with_crash(spark, messy_dir, tmp_path, monkeypatch):
    """Stream shuffled rows in two batches, crash between the second write and its checkpoint commit, then restart."""

    def run(start_job, table_names, sink_owner, sink_name):
        def write_input_batch(batch_id):
            for name in table_names:
                rows = pq.read_table(f"{messy_dir}/{name}.parquet").to_pylist()
                Random(0).shuffle(rows)
                write_rows(
                    tmp_path / "feeds" / name / f"{batch_id}.parquet",
                    name,
                    rows[batch_id::2],
                )

        def run_stream():
            with setting(spark, "spark.sql.shuffle.partitions", "2"):
                await_queries(start_job(spark, str(tmp_path / "feeds"), str(tmp_path)))

        sink = getattr(sink_owner, sink_name)

        def write_then_fail(*args):
            sink(*args)
            raise RuntimeError("crash")

        write_input_batch(0)
        run_stream()
        write_input_batch(1)
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patched.setattr(sink_owner, sink_name, write_then_fail)
            run_stream()
        run_stream()
        return str(tmp_path)

    return run


def test_portfolio_upsert_recovers_from_crash(spark, messy_dir, run_with_crash):
    folder = run_with_crash(
        revisions.start_portfolio_upsert, ["portfolio_revisoes"], KeyedTable, "store"
    )
    assert_matches_sql(
        revisions.REVISED_PROJECTS.read(spark, folder),
        messy_dir,
        build_job_sql("stream_portfolio_upsert"),
    )
    quarantine_df = spark.read.parquet(f"{folder}/quarantined_revisions")
    assert_matches_sql(
        quarantine_df, messy_dir, "FROM portfolio_revisoes WHERE codigo_projeto IS NULL"
    )


def test_unit_filings_recover_from_crash(spark, messy_dir, run_with_crash):
    folder = run_with_crash(
        unit_figures.start_unit_filings, ["pedidos_pi"], KeyedTable, "store"
    )
    assert_matches_sql(
        unit_figures.UNIT_FILINGS.read(spark, folder),
        messy_dir,
        build_job_sql("stream_unit_filings"),
    )
    quarantine_df = spark.read.parquet(f"{folder}/quarantined_filings")
    assert_matches_sql(
        quarantine_df,
        messy_dir,
        "FROM pedidos_pi WHERE unidade IS NULL OR data_pedido IS NULL",
    )


def test_unit_companies_recover_from_crash(spark, messy_dir, run_with_crash):
    projects_df = unit_figures.stage_eligible_projects(
        read_table(spark, messy_dir, "portfolio"), CURRENT_PERIOD
    )
    start_job = partial(unit_figures.start_unit_companies, projects=projects_df)
    folder = run_with_crash(start_job, ["projetos_empresas"], KeyedTable, "store")
    assert_matches_sql(
        unit_figures.UNIT_COMPANIES.read(spark, folder),
        messy_dir,
        build_job_sql("stream_unit_companies"),
    )


def test_first_year_filings_recover_from_crash(spark, messy_dir, run_with_crash):
    folder = run_with_crash(
        filings.start_project_filings,
        ["portfolio", "pedidos_pi"],
        filings,
        "match_batch",
    )
    assert_matches_sql(
        filings.first_year_filings(spark, folder),
        messy_dir,
        build_job_sql("stream_project_filings"),
    )


def test_ingest_quarantines_corrupt_workbook_and_reads_each_file_once(spark, tmp_path):
    valid = make_workbook([["cnpj", "codigo_projeto"], [123, "p"], [123, "p"]])
    # Truncate a valid workbook to simulate a corrupt file.
    files = make_landing_rows(
        *[("projetos_empresas.xlsx", content) for content in (valid[:40], valid)],
        ("other.xlsx", valid),
    )
    for index, file in enumerate(files):
        write_rows(
            tmp_path / "feeds" / "planilhas" / f"{index}.parquet", "planilhas", [file]
        )
        await_queries(
            link_ingest.start_workbook_ingest(
                spark, str(tmp_path / "feeds"), str(tmp_path)
            )
        )
    ingested = link_ingest.read_ingested_links(spark, str(tmp_path))
    assert bag(ingested.accepted) == Counter(
        [(1, 2, 1, "p", "123"), (1, 3, 1, "p", "123")]
    )
    assert bag(ingested.quarantine, "planilha_id") == Counter([(0,)])


def test_keyed_table_reads_only_latest_snapshot_and_later_deltas(spark, tmp_path):
    table = KeyedTable("t", ["key"], full_every=3)
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {}, {"a": None}, {"c": 3, "b": 3}, {"c": 4}]
    ):
        table.store(
            literal_table(spark, list(changes.items()), "key string, value int"),
            batch_id,
            str(tmp_path),
        )
        expected |= changes
        assert dict(table.read(spark, str(tmp_path)).collect()) == expected
    batch_dirs = {
        path.split("/")[-2] for path in table.read(spark, str(tmp_path)).inputFiles()
    }
    assert batch_dirs == {"000000000003-full", "000000000004-changes"}


def test_cli_catch_up_processes_available_input(spark, messy_dir, tmp_path):
    rows = pq.read_table(f"{messy_dir}/pedidos_pi.parquet").to_pylist()
    write_rows(tmp_path / "feeds" / "pedidos_pi" / "all.parquet", "pedidos_pi", rows)
    main(
        [
            "catch-up",
            "unit_filings",
            f"{tmp_path}/feeds",
            f"{tmp_path}/out",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        messy_dir,
        build_job_sql("stream_unit_filings"),
    )


def test_filings_batch_prunes_history_partitions_outside_join_window(spark, tmp_path):
    def make_events(*rows):
        schema = "is_contract boolean, linha bigint, codigo_projeto string, unidade string, day date"
        return literal_table(
            spark,
            [(is_contract, day.year, "p", "u", day) for is_contract, day in rows],
            schema,
        )

    history_df = make_events(
        (True, date(2016, 1, 1)), (True, date(2023, 6, 1)), (False, date(2022, 6, 1))
    )
    filings.match_batch(history_df, 0, str(tmp_path))
    # Corrupt every history partition except the one needed, so that any unnecessary read fails.
    history_files = tmp_path.glob("seen/**/*.parquet")
    unmatched_files = [
        path
        for path in history_files
        if pq.ParquetFile(path).read()["linha"].to_pylist() != [2023]
    ]
    for path in unmatched_files:
        path.write_bytes(b"unreadable")
    filings.match_batch(make_events((False, date(2024, 5, 31))), 1, str(tmp_path))
    assert len(unmatched_files) == 2
    assert bag(
        filings.first_year_filings(spark, str(tmp_path)),
        "portfolio_linha",
        "days_after",
    ) == {(2023, 365): 1}
