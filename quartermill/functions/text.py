"""Normalisation and labelling of manually entered text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermill.functions import ColumnOrName, as_column

AliasRules = Sequence[tuple[str, str]]

TAX_ID_DIGITS = 14

# ASCII replacements for characters in Latin text that accent stripping does not cover.
TRANSLITERATIONS = {"ß": "ss", "œ": "oe", "Œ": "OE", "º": "o", "’": "'"}


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented Latin letter to its base letter using Unicode NFD decomposition."""
    decomposed = (
        (letter, unicodedata.normalize("NFD", letter))
        for letter in map(chr, range(0xC0, 0x2200))
    )
    return {
        letter: parts[0]
        for letter, parts in decomposed
        if len(parts) > 1 and unicodedata.name(parts[0], "").startswith("LATIN")
    }


_BASE_LETTERS = _build_base_letter_map()


def strip_accents(text: ColumnOrName) -> Column:
    """Remove diacritics from Latin letters, handling both precomposed characters and combining marks."""
    without_marks = F.regexp_replace(text, r"\p{M}+", "")
    return F.translate(
        without_marks, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )


def fold_accents(text: ColumnOrName) -> Column:
    """Strip accents and expand ligatures in Latin text, preserving case, whitespace and other scripts."""
    folded = strip_accents(text)
    for character, replacement in TRANSLITERATIONS.items():
        folded = F.replace(folded, F.lit(character), F.lit(replacement))
    return folded


def fold_name(text: ColumnOrName) -> Column:
    """Accent-fold and uppercase a place name for comparison and publishing. Whitespace is not trimmed."""
    return F.upper(fold_accents(text))


def name_key(text: ColumnOrName) -> Column:
    """Build a match key of A-Z and 0-9 that ignores case, accents and punctuation. Return null if the key is empty."""
    return F.nullif(
        F.regexp_replace(F.upper(strip_accents(text)), "[^A-Z0-9]+", ""), F.lit("")
    )


def ascii_only(text: ColumnOrName) -> Column:
    """Remove all non-ASCII characters."""
    return F.regexp_replace(text, r"\P{ASCII}+", "")


def contains_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the regex matches anywhere in the text (case-sensitive), or null for null input."""
    return as_column(text).rlike(pattern)


def rewrite_aliases(text: ColumnOrName, rules: AliasRules) -> Column:
    """Replace the whole value with its canonical form when a rule's pattern matches. Rules are chained in order."""
    rewritten = text = as_column(text)
    for pattern, canonical in rules:
        replacement = re.sub(r"[\\$]", r"\\\g<0>", canonical)
        rewritten = F.regexp_replace(
            rewritten, rf"\A(?s:.*?)(?:{pattern})(?s:.*)", replacement
        )
    return F.when(
        contains_pattern(text, "|".join(f"(?:{pattern})" for pattern, _ in rules)),
        rewritten,
    ).otherwise(text)


def classify(
    text: ColumnOrName,
    pattern: str,
    on_match: str,
    otherwise: str,
    on_null: str | None = None,
) -> Column:
    """Label a string based on whether it contains a match for ``pattern``."""
    text = as_column(text)
    return (
        F.when(text.isNull(), on_null)
        .when(contains_pattern(text, pattern), on_match)
        .otherwise(otherwise)
    )


def threshold_flag(
    value: ColumnOrName, threshold: float, above: str, otherwise: str
) -> Column:
    """Label a number based on whether it exceeds ``threshold``. Nulls get the ``otherwise`` label."""
    return F.when(as_column(value) > threshold, above).otherwise(otherwise)


def as_text(value: ColumnOrName, null_token: str | None = None) -> Column:
    """Cast a value to string, replacing null with ``null_token`` if provided."""
    text = as_column(value).cast("string")
    return text if null_token is None else F.coalesce(text, F.lit(null_token))


def digits(text: ColumnOrName) -> Column:
    """Remove all characters except 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def normal_tax_id(text: ColumnOrName) -> Column:
    """Pad a tax ID to 14 digits, as spreadsheets drop leading zeros. Return null if it has no digits or too many."""
    id_digits = digits(text)
    return F.when(
        F.length(id_digits).between(1, TAX_ID_DIGITS),
        F.lpad(id_digits, TAX_ID_DIGITS, "0"),
    )
