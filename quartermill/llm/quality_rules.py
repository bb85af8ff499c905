"""Rule-based quality filtering with thresholds derived from the corpus, using only built-in Spark functions.

A mergeable quantile sketch of every metric is built per language and source. A document is rejected if a
metric falls far outside its own group's interquartile range (IQR), so values typical of a source pass there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.documents import (
    KEY_COLUMNS,
    document_key,
    join_by_key,
    text_or_empty,
)
from quartermill.llm.runtime import stage
from quartermill.operators.skew import HotKeys, salted_join

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Sentinel group id for the whole corpus; all other group ids are 64-bit hashes.
_CORPUS_GROUP = 0


@dataclass(frozen=True)
class QualityRule:
    """A rule that flags unusually high values of ``measure``, a SQL expression over the ``text_statistics`` counts.

    ``least_spread`` is a lower bound on the IQR. For example, most documents contain no symbols
    at all, and a single symbol must not make a document an outlier.
    """

    name: str
    measure: str
    least_spread: float
    also_low: bool = False


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.4, also_low=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.05),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.08),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.15),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.15),
)


@dataclass(frozen=True)
class ThresholdConfig:
    """Configuration for the outlier thresholds (Tukey fences).

    A text violates one of the ``rules`` if its metric is more than ``reach`` IQRs beyond a quartile. A source's
    thresholds are interpolated linearly from its language's to its own, which get full weight at ``min_group`` texts.
    A language's thresholds are interpolated in the same way from those of the whole corpus, however small it is. This
    avoids abrupt changes in results at any group size. The quartiles have a relative error of ``precision``.
    """

    rules: Sequence[QualityRule] = RULES
    reach: float = 3.0
    min_group: int = 50
    precision: float = 0.005


def _with_repeated_word_count(rows: DataFrame) -> DataFrame:
    """Count the words covered by repeated trigrams. Sorting a row's trigrams makes duplicates adjacent."""
    positions = "CASE WHEN n_words > 3 THEN sequence(0, n_words - 3) ELSE array() END"
    trigram = "struct(xxhash64(words[at], words[at + 1], words[at + 2]) AS hash, at)"
    is_duplicate = (
        "w.hash = get(windows, i - 1).hash OR w.hash = get(windows, i + 1).hash"
    )
    newly_covered = "transform(repeats, (at, i) -> least(3, at - get(repeats, i - 1)))"
    return (
        rows.withColumn(
            "windows", F.expr(f"sort_array(transform({positions}, at -> {trigram}))")
        )
        .withColumn(
            "repeats",
            F.expr(f"sort_array(filter(windows, (w, i) -> {is_duplicate}).at)"),
        )
        .withColumn(
            "n_repeat_words",
            F.expr(f"aggregate({newly_covered}, 0L, (total, n) -> total + n)"),
        )
        .drop("windows", "repeats")
    )


def text_statistics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` plus counts computed over the full text. All counts are zero for null text.

    ``n_lines`` counts the lines that contain a word, and ``n_dup_lines`` those that duplicate an earlier line.
    """
    tokenized = docs.select(*passthrough_cols, text_or_empty()).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    with_counts = tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return _with_repeated_word_count(with_counts).drop("text", "words", "lines")


def _build_quantile_sketches(
    statistics: DataFrame,
    group_cols: Sequence[str],
    rules: Sequence[QualityRule],
    precision: float,
) -> DataFrame:
    """Build a DDSketch per ``group`` and ``rule``: the ``count`` of values per logarithmic bucket (Masson et al. 2019).

    Sketches merge by summing counts, so the result is independent of partitioning, a hot group's buckets are
    spread across all tasks, and language and corpus sketches are obtained by merging those of their sources.
    """
    metrics = F.create_map(
        *[part for rule in rules for part in (F.lit(rule.name), F.expr(rule.measure))]
    )
    base = 1 + 2 * precision
    bucket = F.zeroifnull(
        F.signum("value") * F.pow(base, F.round(F.log(base, F.abs("value"))))
    )
    return (
        statistics.select(*group_cols, F.explode(metrics).alias("rule", "value"))
        .groupBy(*group_cols, "rule", bucket.alias("value"))
        .count()
        .withColumn("group", F.explode(F.array(*group_cols, F.lit(_CORPUS_GROUP))))
        .groupBy("group", "rule", "value")
        .agg(F.sum("count").alias("count"))
    )


def _fences(rule: QualityRule, reach: float) -> Column:
    quartiles = F.percentile(
        F.when(F.col("rule") == rule.name, F.col("value")), [0.25, 0.75], F.col("count")
    )
    margin = reach * F.greatest(quartiles[1] - quartiles[0], F.lit(rule.least_spread))
    return F.struct(
        (quartiles[0] - margin).alias("low"), (quartiles[1] + margin).alias("high")
    ).alias(rule.name)


def _compute_thresholds(
    statistics: DataFrame, group_cols: Sequence[str], config: ThresholdConfig
) -> DataFrame:
    """Compute the unblended ``fences`` of each ``group`` and their ``trust``, a weight from 0 to 1 based on group size."""
    fences = F.struct(*[_fences(rule, config.reach) for rule in config.rules])
    return (
        _build_quantile_sketches(statistics, group_cols, config.rules, config.precision)
        .groupBy("group")
        .agg((F.sum("count") / len(config.rules)).alias("size"), fences.alias("fences"))
        .select(
            "group",
            "fences",
            F.least(F.try_divide("size", F.lit(config.min_group)), F.lit(1)).alias(
                "trust"
            ),
        )
    )


def _violates_rule(rule: QualityRule, group_cols: Sequence[str]) -> Column:
    """Flag rows outside the blended corpus and group thresholds. ``group_cols`` must be ordered most specific first."""

    def blend_threshold(side: str) -> Column:
        blended = F.col("corpus_fences")[rule.name][side]
        for name in reversed(group_cols):
            weight = F.zeroifnull(F.col(f"{name}_trust"))
            group_threshold = F.zeroifnull(F.col(f"{name}_fences")[rule.name][side])
            blended = weight * group_threshold + (1 - weight) * blended
        return blended

    value = F.expr(rule.measure)
    return (
        ~value.between(blend_threshold("low"), blend_threshold("high"))
        if rule.also_low
        else value > blend_threshold("high")
    )


def _apply_rules(docs: DataFrame, config: ThresholdConfig) -> DataFrame:
    group_cols = {
        "source_group": F.xxhash64(F.lit("source"), F.isnull("lang"), "lang", "source"),
        "language_group": F.xxhash64(F.lit("language"), "lang"),
    }
    with_counts = text_statistics(
        docs,
        "doc_id",
        *document_key(),
        *[column.alias(name) for name, column in group_cols.items()],
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    statistics = stage(
        with_counts.withColumn("base_failed", base_failed), "text-statistics"
    )
    thresholds = stage(
        _compute_thresholds(
            statistics.filter("NOT base_failed"), list(group_cols), config
        ),
        "thresholds",
    )

    joined = statistics
    for name in group_cols:
        group_thresholds = thresholds.toDF(name, f"{name}_fences", f"{name}_trust")
        joined = salted_join(
            joined, group_thresholds, name, HotKeys.of(statistics, name), "left"
        )
    corpus_thresholds = thresholds.filter(F.col("group") == _CORPUS_GROUP).select(
        F.col("fences").alias("corpus_fences")
    )
    joined = joined.join(F.broadcast(corpus_thresholds), F.lit(True), "left")
    violations = [
        F.when(_violates_rule(rule, list(group_cols)), rule.name)
        for rule in config.rules
    ]
    evaluated = joined.select(
        *statistics.drop(*group_cols).columns,
        F.array_compact(F.array(*violations)).alias("broken_rules"),
    )
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(broken_rules) = 0")
    )


def evaluate_quality_rules(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics`` counts, ``base_failed``, ``broken_rules`` and ``kept``.

    ``docs`` must also have ``lang`` and ``source``, where null is treated as a regular value. Texts that are
    too short (including null and empty ones) or mostly repetition are marked ``base_failed`` and excluded from
    threshold estimation. A value exactly on a threshold passes. Duplicate rows are each counted and returned.
    """
    return _apply_rules(docs, config).drop(*KEY_COLUMNS)


def drop_rule_violations(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality_rules``, with all their columns.

    Rows with the same id and text are kept or dropped together.
    """
    return join_by_key(
        docs, _apply_rules(docs, config).filter("NOT kept").select(*KEY_COLUMNS), "anti"
    )[0]
