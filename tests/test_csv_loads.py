"""Tests for byte-range CSV reads and atomic delivery loads. The malformed files are synthetic."""

from __future__ import annotations

import csv
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.cli import main
from quartermill.plans.landing.extracts import (
    ingest_csv_file,
    load_delivery,
    read_rejected_deliveries,
)
from quartermill.sinks.versions import read_version
from quartermill.sources import csv_ranges
from quartermill.sources.csv_ranges import CsvFiles, MalformedCsvError
from quartermill.sources.files import list_files
from quartermill.sources.tables import read_tables
from tests.support import bag, write_inputs
from tests.test_files import make_files

SCHEMA = (
    StructType().add("text", "string").add("a.b", "string").add("number", "integer")
)
FRAGMENTS = [
    "\n",
    "\r\n",
    "\r",
    '"',
    '""',
    ",",
    " ",
    "\\",
    "#",
    "NA",
    "ação",
    "😀",
    "\t",
    "x" * 40,
]


def read_csv_records(spark, folder, schema=SCHEMA, **options):
    return CsvFiles(list_files(spark, str(folder)), str(folder), **options).read(schema)


@pytest.mark.parametrize("range_bytes", [1, 13, 1 << 20])
def test_parsed_records_are_independent_of_split_boundaries(
    spark, tmp_path, range_bytes
):
    rng, expected = Random(range_bytes), Counter()
    for name, line_end, encoding in [
        ("unix", "\n", "utf-8"),
        ("windows", "\r\n", "utf-8-sig"),
        ("cut", "\n", "utf-8"),
    ]:
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(4)))
            for _ in range(min(20 * range_bytes, 2_000))
        ]
        rows = [("", "", None), *zip(texts[::2], texts[1::2], range(len(texts)))]
        with (tmp_path / name).open("w", encoding=encoding, newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows([SCHEMA.names, *rows])
            file.truncate(file.tell() - (name == "cut"))
        expected.update(
            (name, record_no, a or None, b or None, n, None)
            for record_no, (a, b, n) in enumerate(rows, start=1)
        )
    assert bag(read_csv_records(spark, tmp_path, range_bytes=range_bytes)) == expected


def test_single_multiline_csv_is_partitioned_evenly_across_cores(spark, tmp_path):
    make_files(
        tmp_path, {"one.csv": b"text,a.b,number\n" + b'"two\nlines",,1\n' * 3_000}
    )
    partition_sizes = [
        count
        for _, count in read_csv_records(spark, tmp_path)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        len(partition_sizes) == spark.sparkContext.defaultParallelism
        and sum(partition_sizes) == 3_000
        and max(partition_sizes) < 1.1 * min(partition_sizes)
    )


def test_malformed_records_are_reported_with_record_numbers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_ranges, "MAX_RECORD_BYTES", 100)
    header = b"text,a.b,number\n"
    contents = {
        "fields": header + b"a,b,1\n\na,b\na,b,1,2\na,b,x\n\xff,b,1\n",
        "header": b"a.b,text,number\n",
        "open": header + b'a,b,1\n"a,b,1\n',
        "runaway": header + b'"a,b,1\n' + b"a,b,1\n" * 50,
        "sound": header,
    }
    records_df = read_csv_records(spark, make_files(tmp_path, contents), range_bytes=16)
    assert set(
        bag(
            records_df.selectExpr(
                "relative_path", "record_no", "substring_index(reason, ':', 1)"
            )
        )
    ) == {
        ("fields", 1, None),
        *(("fields", record_no, "the fields do not fit") for record_no in (3, 4, 5)),
        ("fields", 6, "the text is not UTF-8"),
        ("header", 0, "the header is not text,a.b,number"),
        ("open", 1, None),
        ("open", 2, "a quote is never closed"),
        ("runaway", 1, "the record is too long"),
    }


def test_malformed_file_leaves_table_unchanged(spark, tmp_path):
    input_dir = make_files(
        tmp_path / "in", {"good": b"n\n1\n\n3\n", "bad": b"n\n1\nx\n"}
    )
    table_path = str(tmp_path / "table")
    main(
        [
            "load-csv",
            f"{input_dir}/good",
            table_path,
            "n int",
            "--output",
            f"{tmp_path}/shown",
        ]
    )
    with pytest.raises(MalformedCsvError, match="bad, record 2"):
        ingest_csv_file(
            spark, f"{input_dir}/bad", StructType.fromDDL("n int"), table_path
        )
    assert bag(read_version(spark, table_path)) == Counter([(1, 1), (2, None), (3, 3)])


def test_delivery_load_is_atomic_for_readers(spark, tmp_path):
    table_names = "cnae", "municipios"
    data_dir = write_inputs(
        tmp_path / "data", cnae=[{"linha": 1}], municipios=[{"linha": 1}]
    )
    headers = (
        b"linha,subclasse2,nome_subclasse\n",
        b"linha,no_municipio,sg_uf,cod_municipio,cod_uf\n",
    )

    def load(label, *records, on_written=None):
        contents = {
            f"{name}.csv": header + rows
            for name, header, rows in zip(table_names, headers, records)
        }
        return load_delivery(
            spark,
            make_files(tmp_path / label, contents),
            data_dir,
            table_names,
            on_written,
        )

    def read_row_numbers():
        return [
            sorted(row.linha for row in df.collect())
            for df in read_tables(spark, data_dir, *table_names)
        ]

    def interrupt_load(_):
        assert read_row_numbers() == [[1], [1]]
        raise InterruptedError

    assert not load("malformed", b"2,,\n", b"2,,,,\nx,,,,\n") and not load(
        "incomplete", b"3,,\n"
    )
    with pytest.raises(InterruptedError):
        load("stopped", b"4,,\n", b"4,,,,\n", on_written=interrupt_load)
    assert read_row_numbers() == [[1], [1]]
    assert load("sound", b"5,,\n5,,\n", b"") and read_row_numbers() == [[5, 5], []]
    reasons = dict(
        read_rejected_deliveries(spark, data_dir).select("delivery", "reason").collect()
    )
    assert reasons.keys() == {f"{tmp_path}/malformed", f"{tmp_path}/incomplete"}
    assert reasons[f"{tmp_path}/malformed"].startswith(
        "municipios.csv, record 2: the fields do not fit: x,,,,"
    )
