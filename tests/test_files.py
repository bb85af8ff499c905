"""Tests for directory ingestion, CSV reading and writing, and exports."""

from __future__ import annotations

import csv
import os
from collections import Counter
from fnmatch import fnmatchcase
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.cli import main
from quartermill.definitions import build_job_sql
from quartermill.plans.landing.extracts import ingest_csv_folder
from quartermill.plans.landing.files import land_directory, landing_overlay
from quartermill.plans.landing.library import latest_downloads_intake, manifest_export
from quartermill.plans.reports.rendering import report_display
from quartermill.session import literal_table, setting
from quartermill.sinks.delimited import write_csv
from quartermill.sinks.files import write_files
from quartermill.sources.delimited import read_csv
from quartermill.sources.files import FileRequest, list_files, repartition_files
from quartermill.sources.tables import read_table
from tests.support import assert_matches_sql, bag, get_file_mtimes, write_inputs


def make_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (1_000, 1_000))
    return str(folder)


def csv_rows(folder: Path) -> list[list[str]]:
    """Read the rows of a folder's CSV files in filename order, skipping headers."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += list(csv.reader(file))[1:]
    return rows


def test_list_files_excludes_only_storage_metadata_files(spark, tmp_path):
    data_files = {
        "top": b"1",
        "a/_empty": b"",
        "a/_b c/~$ç%20+.xlsx": b"123",
        "a/.hidden": b"12",
    }
    directory = make_files(
        tmp_path / "land ing", data_files | {"a/.top.crc": b"1", "a/_SUCCESS": b""}
    )
    listing_df = list_files(spark, directory).selectExpr(
        "parent_path", "file_name", "file_size", "unix_seconds(modified_at)"
    )
    assert bag(listing_df) == Counter(
        (os.path.dirname(path) or None, os.path.basename(path), len(content), 1_000)
        for path, content in data_files.items()
    )
    assert bag(
        list_files(spark, directory, recursive=False), "relative_path"
    ) == Counter([("top",)])


@pytest.mark.parametrize(
    "glob", ["p*.xlsx", "?.xlsx", "[!.p]*", "[a-p]*x", "p (1).xlsx", "[", "*"]
)
def test_glob_matches_full_filename(spark, glob):
    names = [
        "p.xlsx",
        "p\n.xlsx",
        "pxxlsx",
        "p.xlsx\n",
        "P.xlsx",
        "ap.xlsx",
        ".xlsx",
        "p (1).xlsx",
        "[",
    ]
    files_df = literal_table(spark, [(name,) for name in names], "file_name string")
    assert bag(files_df.filter(FileRequest(glob=glob).matches())) == Counter(
        (n,) for n in names if fnmatchcase(n, glob)
    )


def test_landing_overlay_gives_precedence_to_later_folder(spark, tmp_path):
    contents = {
        "7/origem/a.xlsx": b"old",
        "7/apoio/a.xlsx": b"",
        "7/origem/x/b": b"no",
        "origem/a.xlsx": b"\x00\xff",
    }
    land_directory(
        spark, make_files(tmp_path / "landing", contents), str(tmp_path / "data")
    )
    for _ in range(2):
        landing_overlay(spark, str(tmp_path / "data"), str(tmp_path / "out"))
    staged_df = spark.read.parquet(str(tmp_path / "out" / "staged_files"))
    assert bag(staged_df, "remessa_id", "file_content", "replaced") == Counter(
        [(7, b"", True), (0, b"\x00\xff", False)]
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = literal_table(
        spark, [("../escaped", b"")], "relative_path string, file_content binary"
    )
    with pytest.raises(Exception, match="outside the target"):
        write_files(files_df, str(tmp_path / "inside"))
    assert not (tmp_path / "escaped").exists()


def test_csv_preserves_special_characters_for_spark_and_other_readers(spark, tmp_path):
    texts = [
        "a\r\nb",
        "a\rb",
        " a ",
        '"',
        '",',
        "\\",
        'a\\"b',
        "#x",
        "NA",
        "null",
        "ação",
        "\n",
        "",
        None,
    ]
    df = literal_table(
        spark, [(text, i) for i, text in enumerate(texts)], "text string, at int"
    )
    path = write_csv(df, str(tmp_path), "t", order=["at"])
    assert bag(read_csv(spark, path, df.schema)) == Counter(
        (text or None, i) for i, text in enumerate(texts)
    )
    assert [text for text, _ in csv_rows(Path(path))] == [text or "" for text in texts]


def test_csv_preserves_microsecond_timestamps(spark, messy_dir, tmp_path):
    filings_df = read_table(spark, messy_dir, "pedidos_pi").select(
        "linha", "data_pedido", "registrado_em"
    )
    assert bag(
        read_csv(spark, write_csv(filings_df, str(tmp_path), "t"), filings_df.schema)
    ) == bag(filings_df)


def test_csv_ingest_maps_files_to_tables_by_name(spark, tmp_path):
    header = b"linha,subclasse2,nome_subclasse\r\n"
    contents = {
        "cnae.a+b c.csv": b"1,007,NA\r\n",
        "cnae.csv": b"2,,x\r\n",
        "cnae2.csv": b"3,,\r\n",
        "old/cnae.csv": b"4,,\r\n",
    }
    contents["ano=2023/cnae.csv"] = b"not even a number,,\r\n"
    folder = make_files(
        tmp_path / "land ing", {name: header + rows for name, rows in contents.items()}
    )
    tables = ingest_csv_folder(spark, folder, str(tmp_path / "data"), ["cnae"])
    assert bag(tables["cnae"]) == Counter(
        [(1, "007", "NA", "cnae.a+b c.csv"), (2, None, "x", "cnae.csv")]
    )
    assert read_table(spark, str(tmp_path / "data"), "cnae").count() == 2


def test_read_csv_ignores_partition_style_subdirectories(spark, tmp_path):
    folder = make_files(tmp_path, {"t.csv": b"a\n1\n", "ano=2023/t.csv": b"a\n2\n"})
    assert bag(read_csv(spark, folder, StructType.fromDDL("a int"))) == {(1,): 1}


def test_missing_extract_fails_ingest_before_any_write(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "data", municipios=[{"no_municipio": "Kept"}])
    initial_mtimes = get_file_mtimes(tmp_path / "data")
    contents = {
        "cnae.csv": b"linha,subclasse2,nome_subclasse\n",
        "municipios.csv": b"",
        "old/municipios.csv": b"x",
    }
    with pytest.raises(FileNotFoundError, match="no extract of municipios"):
        ingest_csv_folder(
            spark,
            make_files(tmp_path / "landing", contents),
            data_dir,
            ["cnae", "municipios"],
        )
    assert get_file_mtimes(tmp_path / "data") == initial_mtimes


@pytest.mark.parametrize(
    "content",
    [
        b"linha,nome_subclasse,subclasse2\n1,a,b\n",
        b"linha,subclasse2,nome_subclasse\nx,a,b\n",
    ],
)
def test_csv_ingest_fails_on_schema_mismatch(spark, tmp_path, content):
    with pytest.raises(Exception, match="cnae.csv"):
        ingest_csv_folder(
            spark,
            make_files(tmp_path / "landing", {"cnae.csv": content}),
            str(tmp_path / "data"),
            ["cnae"],
        )


def test_report_display_preserves_row_order_across_files(spark, small_dir, tmp_path):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        row_count = report_display(spark, small_dir, str(tmp_path)).count()
    assert len(list(tmp_path.glob("report_display/*.csv"))) > 1
    assert [int(row[0]) for row in csv_rows(tmp_path / "report_display")] == list(
        range(1, row_count + 1)
    )


def test_manifest_export_accepts_excel_and_rejects_unsupported_type(
    spark, messy_dir, tmp_path
):
    with pytest.raises(ValueError, match="export type"):
        manifest_export(spark, messy_dir, str(tmp_path), export_type="PDF")
    assert not any(tmp_path.iterdir())
    assert_matches_sql(
        manifest_export(spark, messy_dir, str(tmp_path), "Excel"),
        messy_dir,
        build_job_sql("manifest_export"),
    )


def test_intake_overwrites_previous_output(spark, messy_dir, tmp_path):
    latest_downloads_intake(spark, messy_dir, str(tmp_path))
    latest_downloads_intake(spark, messy_dir, str(tmp_path), count=2, base_name="100%")
    assert set(bag(spark.read.parquet(str(tmp_path / "intake")), "new_name")) == {
        ("100%_1.xlsx",),
        ("100%_2.xlsx",),
    }


def test_cli_lists_lands_and_ingests_directory(spark, tmp_path):
    contents = {
        "cnae.csv": b"linha,subclasse2,nome_subclasse\n1,007,\n",
        "origem/notes.txt": b"x",
    }
    directory = make_files(tmp_path / "landing", contents)
    data_dir = str(tmp_path / "data")

    def run_command(command, *args):
        main([command, directory, *args, "--output", str(tmp_path / command)])
        return spark.read.parquet(str(tmp_path / command))

    assert set(bag(run_command("list-files", "--glob", "*.txt"), "relative_path")) == {
        ("origem/notes.txt",)
    }
    assert set(bag(run_command("land", data_dir), "folder_path")) == {
        ("",),
        ("origem",),
    }
    null_counts = bag(
        run_command("ingest-csv", data_dir, "cnae"), "column_name", "null_count"
    )
    assert set(null_counts) == {("linha", 0), ("subclasse2", 0), ("nome_subclasse", 1)}


def test_write_files_is_idempotent_on_task_retry(spark, tmp_path):
    files_df = literal_table(
        spark, [("a/b.gz", b"whole")], "relative_path string, file_content binary"
    )
    for _ in range(2):
        write_files(files_df, str(tmp_path))
    assert [(path.name, path.read_bytes()) for path in get_file_mtimes(tmp_path)] == [
        ("b.gz", b"whole")
    ]


def test_repartition_files_balances_single_row_group_across_cores_by_size(
    spark, tmp_path, as_if_large
):
    landing_rows = [
        {"planilha_id": n, "file_content": os.urandom(n**2)} for n in range(90)
    ]
    df = repartition_files(
        read_table(spark, write_inputs(tmp_path, planilhas=landing_rows), "planilhas")
    )
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("file_content")))
        .collect()
    ]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(
        sizes
    ) < 1.1 * min(sizes)
