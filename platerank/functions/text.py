"""Unicode-aware text normalization and tokenization. Arguments are SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Scripts written without spaces, and pictographs: each character is treated as one token.
_UNSPACED_CHAR_CLASSES = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{So}"
_WORD_PATTERN = rf"[{_UNSPACED_CHAR_CLASSES}]|[\p{{L}}\p{{M}}\p{{Nd}}&&[^{_UNSPACED_CHAR_CLASSES}]]+"


def strip(text: str) -> Column:
    """Strip leading and trailing whitespace; ``trim`` misses tabs and non-breaking spaces."""
    return expr(rf"regexp_replace({text}, r'(?U)\A\s+|(?<!\s)\s++\z', '')")


def normalize_alphanumeric(text: str) -> Column:
    """Lowercase the text and keep only letters and digits, including accented letters."""
    return expr(rf"regexp_replace(lower({text}), r'[^\p{{L}}\p{{Nd}}]+', '')")


def words(text: str) -> Column:
    """Tokenize the text into distinct words, case-folded so that 'Straße' equals 'STRASSE'."""
    return expr(
        f"array_distinct(regexp_extract_all(lower(upper({text})), r'{_WORD_PATTERN}', 0))"
    )


def char_ngrams(text: str, length: int) -> Column:
    """Return the distinct character n-grams of ``length`` code points."""
    return expr(
        f"array_distinct(regexp_extract_all({text}, '(?s)(?=(.{{{length}}})).', 1))"
    )


def to_sql_literals(*values: str) -> str:
    """Format the values as escaped, comma-separated SQL string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)
