"""Normalization and tokenization of report text, passed as a column name or SQL expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snagmill.functions.expressions import sql_list, sql_text

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: str) -> Column:
    return F.expr(f"btrim({text}, {sql_text(WHITESPACE)})")


def utf16_length(text: str) -> str:
    """Return SQL for the length in UTF-16 code units, matching browsers, where an emoji counts as two."""
    return rf"(length({text}) + regexp_count({text}, r'[\x{{10000}}-\x{{10FFFF}}]'))"


def clean_text(text: str, keep: str = ":/-") -> Column:
    """Lowercase and trim text, replacing each run of characters outside a-z, 0-9 and ``keep`` with one space."""
    escaped_chars = "".join(f"\\{char}" for char in keep)
    # The pattern skips single spaces, which are by far the most common separator and need no replacement.
    separator_pattern = f"[^a-z0-9{escaped_chars}](?:[^a-z0-9{escaped_chars}]+|(?<! ))"
    return F.expr(
        f"trim(regexp_replace(lower({text}), {sql_text(separator_pattern)}, ' '))"
    )


def normalize_live_text(text: str) -> Column:
    """Normalize text as the live service does: like `clean_text`, but also removing colons."""
    return clean_text(text, keep="/-")


def tokenize_live_text(text: str, min_length: int = 1) -> Column:
    """Return the tokens of the text as normalized by `normalize_live_text`, in order."""
    return F.expr(
        f"regexp_extract_all(lower({text}), '[a-z0-9/-]{{{min_length},}}', 0)"
    )


def tokenize_training_text(col_name: str, stop_words: Sequence[str]) -> Column:
    """Extract alphanumeric tokens of two or more characters from a cleaned text column, excluding stop words."""
    tokens = f"regexp_extract_all({col_name}, '[a-z0-9]{{2,}}', 0)"
    return F.expr(
        f"filter({tokens}, token -> token NOT IN {sql_list(stop_words)})"
        if stop_words
        else tokens
    )


def append_bigrams(col_name: str) -> Column:
    """Append space-separated bigrams to a token array column."""
    next_tokens = f"slice({col_name}, 2, size({col_name}))"
    return F.expr(
        f"concat({col_name}, transform({next_tokens}, (token, i) -> concat({col_name}[i], ' ', token)))"
    )


def location_label(facility: str = "facility", room: str = "room") -> Column:
    return F.concat_ws(" · ", facility, room)
