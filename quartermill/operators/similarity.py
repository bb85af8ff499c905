"""Exact similarity joins that prune candidate pairs to avoid an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.operators.ordering import with_group_row_number
from quartermill.operators.skew import HotKeys, salted_join
from quartermill.storage import stage

OWNERS_PER_TILE = 500
MAX_TILES = 1_024


def _rank_items(
    memberships: DataFrame, min_overlap: int, min_jaccard: Fraction
) -> DataFrame:
    """Rank each owner's shared items by descending frequency and add its minimum required overlap as ``needs``."""
    memberships = stage(
        memberships.select("owner", "item").dropna().distinct(), "members"
    )
    frequencies = (
        memberships.groupBy("item")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    set_sizes = (
        memberships.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_overlap)
    )
    min_jaccard_overlap = F.expr(
        f"(size * {min_jaccard.numerator} - 1) div {min_jaccard.denominator} + 1"
    )
    shared_items = salted_join(
        memberships, frequencies, "item", HotKeys.of(memberships, "item")
    )
    shared_items = stage(
        salted_join(shared_items, set_sizes, "owner", HotKeys.of(memberships, "owner")),
        "shareable",
    )
    ranked_df = with_group_row_number(
        shared_items, ["owner"], [F.desc("frequency"), F.desc("item")], "rank"
    )
    return stage(
        ranked_df.withColumn(
            "needs", F.greatest(F.lit(min_overlap), min_jaccard_overlap)
        ),
        "ranked",
    )


def _count_rare_overlaps(rare_items: DataFrame) -> DataFrame:
    """Count the rare items shared by each pair of owners. Items with many owners are salted across several tasks."""
    num_tiles = F.least(F.ceil(F.col("frequency") / OWNERS_PER_TILE), F.lit(MAX_TILES))
    left = rare_items.select(
        "item",
        F.pmod(F.xxhash64("owner"), num_tiles).alias("tile"),
        F.col("owner").alias("owner_a"),
    )
    right = rare_items.select(
        "item",
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
        F.col("owner").alias("owner_b"),
    )
    # An explicit partition count stops AQE from coalescing small partitions that fan out in the join.
    num_partitions = int(
        rare_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        left.repartition(num_partitions, "item", "tile")
        .join(right, ["item", "tile"])
        .filter("owner_a < owner_b")
        .groupBy("owner_a", "owner_b")
        .agg(F.count("*").alias("rare_shared"))
    )


def find_similar_sets(
    memberships: DataFrame, min_overlap: int, min_jaccard: Fraction = Fraction(0)
) -> DataFrame:
    """Return all owner pairs with at least ``min_overlap`` shared items and at least ``min_jaccard`` similarity.

    ``memberships`` has the columns ``owner`` and ``item``. The result has ``owner_a`` < ``owner_b``,
    ``shared``, ``size_a``, ``size_b`` and ``jaccard``.

    Uses prefix filtering (Chaudhuri et al. 2006; Xiao et al. 2008). If an owner requires an overlap of ``n``,
    its ``n - 1`` most frequent items (the suffix) are excluded from candidate generation, because any matching
    pair must also share a rarer prefix item. A very frequent item that is in all its owners' suffixes therefore
    generates no candidates. Suffix items are then verified only for the remaining candidates, keeping counts exact.
    """

    def meets_thresholds(overlap: Column) -> Column:
        union_size = F.col("size_a") + F.col("size_b") - overlap
        return (overlap >= min_overlap) & (
            overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator
        )

    ranked_df = _rank_items(memberships, min_overlap, min_jaccard)
    owners = ranked_df.filter("rank = needs").selectExpr(
        "owner", "size", "needs - 1 AS held", "struct(frequency, item) AS cut"
    )
    pairs = _count_rare_overlaps(ranked_df.filter("rank >= needs"))
    hot_owners = HotKeys.of(ranked_df, "owner")
    for side in "ab":
        pairs = salted_join(
            pairs,
            owners.toDF(*[f"{name}_{side}" for name in owners.columns]),
            f"owner_{side}",
            hot_owners,
        )
    # Any shared item not counted in rare_shared is in the suffix of the owner with the lower prefix boundary (cut).
    max_overlap = F.expr(
        "least(rare_shared + if(cut_a < cut_b, held_a, held_b), size_a, size_b)"
    )
    candidates = pairs.filter(meets_thresholds(max_overlap)).selectExpr(
        "*",
        "if(cut_a < cut_b, owner_a, owner_b) AS owner",
        "if(cut_a < cut_b, owner_b, owner_a) AS other",
    )
    overlap = F.col("shared")
    return (
        salted_join(
            candidates,
            ranked_df.filter("rank < needs").select("owner", "item"),
            "owner",
            hot_owners,
            "left",
        )
        .join(
            ranked_df.selectExpr("owner AS other", "item", "true AS found"),
            ["other", "item"],
            "left",
        )
        .groupBy("owner_a", "owner_b", "size_a", "size_b")
        .agg((F.max("rare_shared") + F.count("found")).alias("shared"))
        .filter(meets_thresholds(overlap))
        .selectExpr(
            "owner_a",
            "owner_b",
            "shared",
            "size_a",
            "size_b",
            "shared / (size_a + size_b - shared) AS jaccard",
        )
    )


def _segment_join_keys(
    text: str, max_edits: int, variants: Sequence[tuple[int, int, int]]
) -> Column:
    """Explode ``text`` into distinct segment join keys for the (length delta, segment index, shift) ``variants``."""
    num_segments, keys = max_edits + 1, []
    for length_delta, index, shift in variants:
        length = f"(length({text}) + {length_delta})"
        start, end = (
            f"int({length} * {bound} div {num_segments})"
            for bound in (index, index + 1)
        )
        segment = f"substring({text}, {start} + {shift + 1}, {end} - {start})"
        keys.append(
            f"struct({length} AS length, {index} AS number, {segment} AS piece)"
        )
    return F.expr(f"explode(array_distinct(array({', '.join(keys)})))")


def fuzzy_join(
    texts: DataFrame,
    text: str,
    lookup_df: DataFrame,
    lookup_col: str,
    on: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Join rows with equal ``on`` columns whose ``text`` and ``lookup_col`` differ by at most ``max_edits`` edits.

    The result is deduplicated and has the Levenshtein distance in ``edits``.

    Each lookup value is split into ``max_edits + 1`` segments, at least one of which must appear unchanged and
    near the same position in any match (Li et al. 2011). Only rows that share such a segment are compared.
    """
    segment_indices = range(max_edits + 1)
    offsets = range(-max_edits, max_edits + 1)
    lookup_variants = [(0, index, 0) for index in segment_indices]
    probe_variants = [
        (length_delta, index, shift)
        for length_delta in offsets
        for index in segment_indices
        for shift in offsets
        if abs(shift) <= index and abs(shift + length_delta) <= max_edits - index
    ]
    return (
        texts.withColumn(
            "_segment", _segment_join_keys(text, max_edits, probe_variants)
        )
        .join(
            lookup_df.withColumn(
                "_segment", _segment_join_keys(lookup_col, max_edits, lookup_variants)
            ),
            [*on, "_segment"],
        )
        .withColumn("edits", F.levenshtein(text, lookup_col))
        .filter(F.col("edits") <= max_edits)
        .drop("_segment")
        .distinct()
    )
