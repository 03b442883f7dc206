"""Column expressions for text processing. All of them treat null as an empty string."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    text = null_to_empty(text)
    # On pure ASCII, `lower` is equivalent to `translate` and several times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(f"{_NOT_SPACE}+"), 0)


def has_word(text: Column | str) -> Column:
    """Check whether the text contains anything other than ASCII whitespace."""
    return null_to_empty(text).rlike(_NOT_SPACE)


def truncate_words(text: Column | str, max_words: Column) -> Column:
    """Truncate the text after `max_words` words, preserving the original whitespace."""
    parts = F.split(null_to_empty(text), f"(?<={_NOT_SPACE})(?={_SPACE})")
    return F.array_join(F.slice(parts, 1, max_words.cast("int")), "")
