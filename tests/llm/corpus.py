"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.session import literal_table

Row = tuple[int | None, str | None]

SYLLABLES = "an er in on re th ou ti st en ly ment tion é ñ ü".split()
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = "_result key_id key_hash row node start end length slice score kept_bytes removed words ids count".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate text from short synthetic words with a skewed, Zipf-like frequency distribution."""
    rng = random.Random(seed)
    ranks = [int(vocabulary ** rng.random()) for _ in range(num_words)]
    return " ".join(
        "".join(SYLLABLES[int(digit, 16)] for digit in f"{rank:x}") for rank in ranks
    )


def edited(text: str, *positions: int, word: str = "changed") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = word
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "one  TWO\n"),
    (
        6,
        "ÀB àb\u00a0c \u3000 \x1c\x00 漢字🙂 e\u0301 it's  \n\n  <|endoftext|> 12345 #*$%&|<>",
    ),
    (7, "echo " * 300),
    (8, "x" * 3_000),
    (9, generate_text(9, 30_000)),
    (10, generate_text(10, 120)),
    (10, generate_text(10, 120)),
    (10, generate_text(11, 120)),
    (None, generate_text(12, 120)),
    (None, None),
    (-(2**63), generate_text(13, 90)),
    (2**63 - 1, generate_text(13, 90)),
]


def documents(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Build a three-partition DataFrame with null language and source, plus columns to test name collisions."""
    df = literal_table(spark, rows, "doc_id long, text string").repartition(3)
    null_columns = {name: F.lit(None).cast("string") for name in ("lang", "source")}
    return df.withColumns(
        null_columns | {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Return the members of each node's connected component, indexed by node."""
    component_by_node = [[node] for node in range(num_nodes)]
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] + component_by_node[dst]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node


def lowest(ids: Iterable[Hashable]) -> Hashable:
    return min((value for value in ids if value is not None), default=None)
