"""Tests for period histories, versioned writes, snapshots, table sinks and staging in the shared folder."""

from __future__ import annotations

from collections import Counter
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quartermill.session import literal_table
from quartermill.sinks import table_sets
from quartermill.sinks.datasets import (
    publish_period,
    publish_periods,
    read_history,
    replace_dataset,
)
from quartermill.sinks.delimited import write_csv
from quartermill.sinks.snapshots import Snapshots
from quartermill.sinks.table_sets import PartitionLayout, TableSet
from quartermill.sinks.tables import CatalogTables, JdbcTables
from quartermill.sinks.versions import read_version, write_version
from quartermill.sources.delimited import read_csv
from quartermill.storage import IterativeStager, shared_folder, stage
from tests.support import bag, get_file_mtimes


@pytest.fixture
def edition(spark):
    return lambda *rows: literal_table(spark, rows, "dt_ref string, value int")


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises an error in its last partition when written."""
    return spark.range(9, numPartitions=3).selectExpr(
        "'x' AS dt_ref", "if(id = 8, raise_error('stopped'), 1) AS value"
    )


def test_publish_period_overwrites_only_target_partition(spark, tmp_path, edition):
    history_path = str(tmp_path)
    publish_period(edition(("202406", 1)), history_path, "202406")
    initial_mtimes = get_file_mtimes(tmp_path / "period=202406")
    for rows in ([("202409", 2), ("202409", 3)], [("202409", 4)], [("202409", 4)], []):
        publish_period(edition(*rows), history_path, "202409")
        assert bag(read_history(spark, history_path, edition().schema)) == Counter(
            [("202406", 1), *rows]
        )
    assert get_file_mtimes(tmp_path / "period=202406") == initial_mtimes


def test_failed_republish_preserves_existing_partition(
    spark, tmp_path, edition, failing
):
    publish_period(edition(("202409", 1)), str(tmp_path), "202409")
    with pytest.raises(Exception, match="stopped"):
        publish_period(failing, str(tmp_path), "202409")
    assert bag(read_history(spark, str(tmp_path), edition().schema)) == Counter(
        [("202409", 1)]
    )


def test_iterative_stager_reuses_two_folders(spark):
    stager, df, folders = IterativeStager(spark, "loop"), spark.range(3), set()
    for _ in range(5):
        df, (total,) = stager.stage(df.selectExpr("id + 1 AS id"), F.sum("id"))
        folders |= {path.rpartition("/")[0] for path in df.inputFiles()}
    assert (total, len(folders)) == (18, 2)


def test_publish_periods_clears_target_partitions_without_rows(
    spark, tmp_path, edition
):
    history_path = str(tmp_path / "history")
    publish_periods(
        edition(("01", 1), ("02", 2), ("03", 3)), history_path, ["01", "02", "03"]
    )
    assert bag(
        publish_periods(edition(("03", 4)), history_path, ["02", "03"])
    ) == Counter([("03", 4)])
    assert bag(read_history(spark, history_path, edition().schema)) == Counter(
        [("01", 1), ("03", 4)]
    )


def test_failed_write_keeps_previous_version_current(spark, tmp_path, edition, failing):
    table_path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_version(spark, table_path)
    write_version(edition(("a", 1)), table_path)
    with pytest.raises(Exception, match="stopped"):
        write_version(failing, table_path)
    write_version(read_version(spark, table_path).union(edition(("b", 2))), table_path)
    assert bag(read_version(spark, table_path)) == Counter([("a", 1), ("b", 2)])


def test_snapshot_is_atomic_and_immutable(spark, tmp_path, edition, failing):
    snapshots = Snapshots(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        snapshots.take("run", {"one": edition(("old", 0)), "two": failing})
    assert snapshots.labels() == []
    with pytest.raises(FileNotFoundError):
        snapshots.restore("run", "one")
    snapshots.take("run", {"one": edition(("01", 1)), "two": edition()})
    with pytest.raises(FileExistsError):
        snapshots.take("run", {"one": edition()})
    assert (snapshots.labels(), snapshots.tables("run")) == (["run"], ["one", "two"])
    assert bag(snapshots.restore("run", "one")) == Counter([("01", 1)])
    assert snapshots.restore("run", "two").dtypes == edition().dtypes


def test_catalog_tables_match_columns_by_name_and_persist_across_catalogs(
    spark, tmp_path
):
    df = literal_table(spark, [("a", 1)], "`Município` string, value int")
    location = str(tmp_path / "it's here")
    CatalogTables(spark, location).append("202409_t", df)
    tables = CatalogTables(spark, location, database="another_session")
    tables.append("202409_t", df.select("value", "Município"))
    assert bag(spark.table("another_session.202409_t"), "Municpio", "value") == Counter(
        {("a", 1): 2}
    )
    tables.empty("202409_t")
    assert tables.read("202409_t").isEmpty() and tables.read("202409_t").columns == [
        "Municpio",
        "value",
    ]


def test_failed_load_preserves_existing_table(spark, tmp_path, edition, failing):
    tables = CatalogTables(spark, str(tmp_path), database="failing_loads")
    tables.replace("t", edition(("old", 1)))
    for load in (tables.replace, tables.append):
        with pytest.raises(Exception, match="stopped"):
            load("t", failing.withColumn("extra", F.lit(0)))
        assert (
            bag(spark.table("failing_loads.t"))
            == bag(tables.read("t"))
            == {("old", 1): 1}
        )
    tables.replace("t", tables.read("t").withColumn("value", F.col("value") + 1))
    assert bag(spark.table("failing_loads.t")) == {("old", 2): 1}
    tables.replace("t", spark.range(1))
    assert spark.table("failing_loads.t").dtypes == [("id", "bigint")]


def test_append_with_new_column_evolves_schema_without_rewriting_files(
    spark, tmp_path, edition
):
    tables = CatalogTables(spark, str(tmp_path), database="widened")
    tables.append("t", edition(("a", 1)))
    initial_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if path.suffix == ".parquet"
    }
    tables.append(
        "t", literal_table(spark, [("x", 2)], "`Observação` string, VALUE bigint")
    )
    for df in (
        spark.table("widened.t"),
        CatalogTables(spark, str(tmp_path), database="widened_later").read("t"),
    ):
        assert df.dtypes == [
            ("dt_ref", "string"),
            ("value", "int"),
            ("Observao", "string"),
        ]
        assert bag(df) == Counter([("a", 1, None), (None, 2, "x")])
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_replace_does_not_overwrite_managed_table_with_same_name(
    spark, tmp_path, edition
):
    spark.range(1).write.saveAsTable("managed_elsewhere")
    with pytest.raises(FileExistsError):
        CatalogTables(spark, str(tmp_path), database="default").replace(
            "managed_elsewhere", edition(("a", 1))
        )
    assert bag(spark.table("managed_elsewhere")) == {(0,): 1}


@pytest.mark.parametrize("write", [replace_dataset, write_csv])
def test_failed_overwrite_preserves_existing_dataset(
    spark, tmp_path, edition, failing, write
):
    def read_stored_rows():
        path = f"{tmp_path}/t"
        return bag(
            read_csv(spark, path, edition().schema)
            if write is write_csv
            else spark.read.parquet(path)
        )

    write(edition(("old", 1)), str(tmp_path), "t")
    with pytest.raises(Exception, match="stopped"):
        write(failing, str(tmp_path), "t")
    assert read_stored_rows() == {("old", 1): 1}
    write(edition(("new", 2)), str(tmp_path), "t")
    assert read_stored_rows() == {("new", 2): 1}


def test_table_set_commits_atomically(spark, tmp_path, edition, failing):
    tables = TableSet(spark, str(tmp_path))
    with tables.change("first") as txn:
        txn.replace("one", edition(("a", 1)))
    first_version = tables.current()
    with pytest.raises(Exception, match="stopped"), tables.change("stopped") as txn:
        txn.append("one", edition(("b", 2)))
        assert bag(tables.current().read("one")) == {("a", 1): 1}
        txn.replace("two", failing)
    with pytest.raises(RuntimeError, match="another writer"), tables.change(
        "slow"
    ), tables.change("quick") as txn:
        txn.replace("one", edition(("c", 3)))
    assert (
        tables.current().applied == ["first", "quick"] and "two" not in tables.current()
    )
    assert (bag(first_version.read("one")), bag(tables.current().read("one"))) == (
        {("a", 1): 1},
        {("c", 3): 1},
    )


def test_partitions_are_read_and_replaced_independently_and_appends_are_compacted(
    spark, tmp_path, edition, monkeypatch
):
    monkeypatch.setattr(table_sets, "MAX_ADDITIONS", 2)
    by_period = PartitionLayout(F.col("dt_ref"))
    with TableSet(spark, str(tmp_path)).change() as txn:
        txn.append("t", edition(("a", 0), ("b", 0), ("c", 0)), by_period)
        for value in (1, 2, 3):
            txn.append("t", edition(("a", value)), by_period)
        txn.replace_parts("t", edition(("b", 9)), by_period, ["b", "c"])
        with pytest.raises(ValueError, match="unasked"):
            txn.replace_parts("t", edition(("a", 9)), by_period, ["b"])
        with pytest.raises(ValueError, match="has the columns"):
            txn.append("t", spark.range(1), by_period)
    assert (
        txn.parts("t") == ["a", "b"]
        and len(txn.read("t", ["a", "z"]).inputFiles()) == 2
    )
    assert bag(txn.read("t")) == Counter(
        [("a", 0), ("a", 1), ("a", 2), ("a", 3), ("b", 9)]
    )


def test_jdbc_loads_delegate_to_dataframe_writer(spark, edition):
    # The JDBC URL is a placeholder; no connection is opened.
    tables = JdbcTables(spark, "jdbc:example:reports", {"user": "loader"})
    with patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        tables.append("202409_t", edition())
        tables.replace("202409_t", edition())
    assert [call.args for call in mock_jdbc.call_args_list] == [
        ("jdbc:example:reports", '"202409_t"', mode, {"user": "loader"})
        for mode in ("append", "overwrite")
    ]


def test_tables_are_staged_in_shared_folder(spark, edition):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in stage(edition(("a", 1))).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
