"""Column expressions for matching, normalizing and tokenizing item names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_fragment(name: Column, substring: Column) -> Column:
    """Check whether `name` contains the literal `substring` (no wildcards), ignoring case."""
    return F.contains(F.upper(name), F.upper(substring))


def contains_pattern(name: Column, pattern: str) -> Column:
    """Match like `contains_fragment`, but treat `_` and `%` as SQL LIKE wildcards."""
    escaped_pattern = pattern.replace("\\", "\\\\")
    return F.like(F.upper(name), F.upper(F.lit(f"%{escaped_pattern}%")))


def normalize_name(name: Column) -> Column:
    """Lowercase and trim the name, and collapse repeated spaces."""
    return F.trim(F.regexp_replace(F.lower(name), " {2,}", " "))


def extract_product(name: Column) -> Column:
    """Extract the normalized product from a "product (colour) size" name, or null if empty."""
    return F.nullif(normalize_name(F.substring_index(name, "(", 1)), F.lit(""))


def extract_words(name: Column) -> Column:
    """Return the distinct alphabetic tokens in the lowercased name."""
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"\p{L}+"), 0))


def extract_trigrams(text: Column) -> Column:
    """Return the sorted, distinct code point trigrams in the text."""
    trigrams = F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1)
    return F.sort_array(F.array_distinct(trigrams))
