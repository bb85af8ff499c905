"""Tests for release errata and delivery audits. The small tables and corrupted files are synthetic test data."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest

from quartermill.definitions import build_job_sql
from quartermill.operators.comparing import diff_tables
from quartermill.period import CURRENT_PERIOD
from quartermill.plans.delivery.release import PeriodReleases
from quartermill.plans.delivery.review import ROW_KEYS, audit_delivery, release_errata
from quartermill.session import literal_table
from tests.support import bag, records, run_sql, write_inputs
from tests.test_workbooks import expected_input_rows


def reference_changes(old_rows, new_rows, key):
    rows_by_key = defaultdict(lambda: ([], []))
    for side, rows in enumerate((old_rows, new_rows)):
        for row in rows:
            rows_by_key[tuple(row[column] for column in key)][side].append(row)
    for key_values, (before, after) in rows_by_key.items():
        if len(before) != len(after):
            kind = "added" if not before else "recounted" if after else "removed"
            yield key_values, (kind, None, None, len(before), len(after))
        for column in before[0] if before and after else ():
            old_counts, new_counts = (
                Counter(row[column] for row in rows) for rows in (before, after)
            )
            for value in old_counts.keys() ^ new_counts.keys():
                kind = "withdrawn" if value in old_counts else "introduced"
                text = None if value is None else str(value)
                yield key_values, (
                    kind,
                    column,
                    text,
                    old_counts[value],
                    new_counts[value],
                )


def test_diff_tables_matches_reference_for_null_duplicate_and_skewed_keys(
    spark, as_if_large
):
    rng = Random(0)
    old = [
        (rng.choice([None, "hot", f"k{n % 70}"]), rng.choice([None, "", "a"]), "b")
        for n in range(200)
    ]
    new = [(key, x, rng.choice([y] * 9 + [None])) for key, x, y in old[20:]] + old[-5:]
    old, new = [*old, ("moved", "a", None)], [
        *new,
        ("moved", None, "a"),
        ("fresh", "a", "b"),
    ]
    versions = [
        literal_table(spark, rows, "k string, x string, y string")
        for rows in (old, new)
    ]
    diff_df = diff_tables(*versions, ["k"])
    expected = list(
        reference_changes(records("k x y", *old), records("k x y", *new), ["k"])
    )
    assert len({change[0] for _, change in expected}) == 5
    assert bag(diff_df) == Counter(key + change for key, change in expected)


def test_release_errata_lists_all_changes_from_corrections(spark, medium_dir, tmp_path):
    files = run_sql(medium_dir, "FROM planilhas").to_pylist()
    originals = {
        (file["remessa_id"], file["file_name"])
        for file in files
        if file["folder_path"] == "origem"
    }
    uncorrected = [
        f
        for f in files
        if f["folder_path"] != "apoio"
        or (f["remessa_id"], f["file_name"]) not in originals
    ]
    old_dir = write_inputs(
        tmp_path / "first",
        **expected_input_rows(write_inputs(tmp_path / "early", planilhas=uncorrected)),
    )
    new_dir = write_inputs(tmp_path / "second", **expected_input_rows(medium_dir))
    expected = Counter()
    for report, keys in ROW_KEYS.items():
        versions = [
            run_sql(data_dir, build_job_sql(report)).to_pylist()
            for data_dir in (old_dir, new_dir)
        ]
        for key, change in reference_changes(*versions, keys):
            key_fields = dict(zip(keys.values(), key))
            expected[
                report,
                *map(key_fields.get, ("codigo_projeto", "cnpj", "unidade")),
                *change,
            ] += 1
    assert expected and bag(release_errata(spark, medium_dir)) == expected


def test_audit_delivery_reports_altered_missing_and_surplus_items(spark, tmp_path):
    def lay_out(folder, **contents):
        Path(folder).mkdir(parents=True)
        for name, content in contents.items():
            Path(folder, f"{name}.xlsx").write_bytes(content)

    releases = PeriodReleases(spark, str(tmp_path), CURRENT_PERIOD)
    df = literal_table(spark, [(1,), (None,)], "n int")
    with pytest.raises(FileNotFoundError, match="was not released"):
        audit_delivery(releases)
    unchanged_table, duplicated_table, missing_table = (
        f"202409_{report}" for report in ROW_KEYS
    )
    releases.backups.take(
        "run", dict.fromkeys((unchanged_table, duplicated_table, missing_table), df)
    )
    releases.tables.replace(unchanged_table, df)
    releases.tables.replace(duplicated_table, df.union(df))
    lay_out(releases.workbook_folder("run"), same=b"1", edited=b"2", gone=b"3")
    lay_out(releases.workbook_folder(), same=b"1", edited=b"5", stray=b"4")
    with patch.object(releases, "history", return_value=["run"]):
        findings = dict(bag(audit_delivery(releases), "item", "finding").keys())
    workbook_findings = {
        "edited.xlsx": "altered",
        "gone.xlsx": "missing",
        "stray.xlsx": "surplus",
    }
    assert findings == {
        duplicated_table: "altered",
        missing_table: "missing",
        **workbook_findings,
    }
