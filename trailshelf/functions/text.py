"""Column expressions for tokenizing and hashing text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of two or more letters, digits, combining marks or underscores. A token is a
# word that contains only ASCII letters and digits.
WORD_PATTERN = r"[\w\p{L}\p{Nd}\p{Mn}]{2,}"
TOKEN_PATTERN = r"\A[a-z0-9]{2,}\z"

TEXT_KEY = ("text_key_high", "text_key_low")


def words(text_col: Column | str) -> Column:
    """Extract the lowercased words in order. Returns null for null input."""
    return F.regexp_extract_all(F.lower(text_col), F.lit(WORD_PATTERN), 0)


def is_token(word: Column | str) -> Column:
    """Return whether a lowercased word is a valid token."""
    return F.regexp_like(word, F.lit(TOKEN_PATTERN))


def tokens(text_col: Column | str) -> Column:
    """Extract the tokens in order, including duplicates. Returns null for null input."""
    return F.filter(words(text_col), is_token)


def with_text_key(df: DataFrame, text_col: str) -> DataFrame:
    """Add the two ``TEXT_KEY`` columns, a 128-bit hash used as a surrogate key for the text.

    Rows exploded from a text carry the hash, so their size does not depend on the text's length.
    The probability of any collision among a trillion distinct texts is about 1 in 10^15.
    """
    return df.withColumns(
        {name: F.xxhash64(F.lit(name), text_col) for name in TEXT_KEY}
    )


def split_menu_levels(trail_col: Column | str) -> Column:
    """Split a trail on ``>``, trim ASCII whitespace and drop empty levels."""
    trimmed_levels = F.transform(
        F.split(trail_col, ">"), lambda level: F.btrim(level, F.lit(" \t\r\n"))
    )
    return F.array_remove(trimmed_levels, "")
