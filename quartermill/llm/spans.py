"""Utilities for removing byte ranges from documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.documents import KEY_COLUMNS, join_by_key, text_or_empty

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _zip_spans(starts: Column, ends: Column) -> Column:
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. With starts and ends sorted separately, a start past the previous end marks a gap."""
    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    gaps = F.filter(
        _zip_spans(ends, F.slice(starts, 2, F.size(starts))),
        lambda gap: gap["start"] < gap["end"],
    )
    return _zip_spans(
        F.array_prepend(gaps["end"], F.array_min(starts)),
        F.array_append(gaps["start"], F.array_max(ends)),
    )


def cut(data: Column, span: Column) -> Column:
    """Return the bytes from the span's ``start`` (inclusive) to its ``end`` (exclusive)."""
    return F.substring(data, span["start"] + 1, span["end"] - span["start"])


def _trim_partial_utf8(fragment: Column) -> Column:
    text = fragment.cast("string")
    return F.coalesce(
        F.try_validate_utf8(text),
        F.btrim(F.make_valid_utf8(text), F.lit("\N{REPLACEMENT CHARACTER}")),
    )


def merge_spans(spans: DataFrame, *group_columns: str) -> DataFrame:
    """Return one row per group, with its overlapping or adjacent ``spans`` merged into ``runs``."""
    grouped_df = spans.groupBy(*group_columns).agg(
        F.collect_set(F.struct("start", "end")).alias("runs")
    )
    return grouped_df.withColumn("runs", _merged(F.col("runs")))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` (document key, ``start`` and ``end`` as UTF-8 byte offsets) from ``text``. Spans may overlap.

    Adds or replaces ``n_bytes`` (original length), ``removed`` (merged spans), ``n_removed`` and ``kept_bytes``
    (exact remaining bytes). Partial characters at span boundaries are also trimmed from ``text``. Null text stays null.
    """
    return remove_runs(docs, merge_spans(spans, *KEY_COLUMNS))


def remove_runs(docs: DataFrame, runs_df: DataFrame, min_words: int = 0) -> DataFrame:
    """Like ``remove_spans``, but take at most one row of merged ``runs`` per document key. Extra columns are passed through.

    Runs with fewer than ``min_words`` words are not removed unless they cover the entire text.
    """
    joined_df, matched_row = join_by_key(docs, runs_df, "left")
    removed = F.col("removed")
    data = F.col("kept_bytes")

    def should_remove(run: Column) -> Column:
        words = F.split(
            F.btrim(cut(data, run).cast("string"), F.lit(_WHITE_SPACE)),
            f"[{_WHITE_SPACE}]+",
            min_words,
        )
        return (run["end"] - run["start"] == F.length(data)) | (
            F.size(words) == min_words
        )

    runs = F.coalesce(matched_row["runs"], F.array())
    retained_runs = _zip_spans(
        F.array_prepend(removed["end"], 0),
        F.array_append(removed["start"], F.length(data)),
    )
    output_columns = {
        "n_bytes": F.length(data).cast("long"),
        "n_removed": F.aggregate(
            removed, F.lit(0), lambda total, run: total + run["end"] - run["start"]
        ).cast("long"),
        "kept_bytes": F.array_join(
            F.transform(retained_runs, lambda run: cut(data, run).cast("string")), ""
        ).cast("binary"),
        "text": F.when(
            F.isnotnull("text"),
            F.array_join(
                F.transform(
                    retained_runs, lambda run: _trim_partial_utf8(cut(data, run))
                ),
                "",
            ),
        ),
        **{
            name: matched_row[name]
            for name in runs_df.drop(*KEY_COLUMNS, "runs").columns
        },
    }
    with_bytes_df = joined_df.withColumn("kept_bytes", text_or_empty().cast("binary"))
    with_runs_df = with_bytes_df.withColumn(
        "removed", F.filter(runs, should_remove) if min_words else runs
    )
    return with_runs_df.withColumns(output_columns).drop(joined_df.columns[-1])
