"""Substring, wildcard and fuzzy search on item names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions import text
from stockwright.operators import ledger
from stockwright.operators.joins import broadcast_if_small
from stockwright.operators.scan import sort_and_number
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL

ITEM_NAME_COL = "stock_item_name"


def find_item(
    dataset: Dataset, substring: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return ledger items whose name contains `substring`, numbered in lexicographic ID order."""
    matching_items = _find_ledger_items(
        dataset, text.contains_fragment(F.col(ITEM_NAME_COL), F.lit(substring)), policy
    )
    return sort_and_number(matching_items, F.col(ITEM_ID_COL).cast("string"))


def find_by_pattern(
    dataset: Dataset, pattern: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return ledger items whose name contains a match for `pattern` (`_` and `%` are wildcards)."""
    return _find_ledger_items(
        dataset, text.contains_pattern(F.col(ITEM_NAME_COL), pattern), policy
    )


def _find_ledger_items(
    dataset: Dataset, predicate: Column, policy: Policy
) -> DataFrame:
    """Return matching ledger items, checking only their lines and without computing balances."""
    matching_items = dataset.stock_items.where(predicate).select(
        ITEM_ID_COL, ITEM_NAME_COL
    )
    filtered_dataset = ledger.filter_by_items(
        dataset, broadcast_if_small(matching_items.select(ITEM_ID_COL))
    )
    return matching_items.join(
        ledger.ledger_item_ids(filtered_dataset, policy), ITEM_ID_COL, "semi"
    )


def find_fuzzy_matches(
    items: DataFrame, search_words: Sequence[str], max_edits: int = 2
) -> DataFrame:
    """For each search word, find items with a word within `max_edits` edits, without a shuffle."""

    def find_best_match(search_word: str) -> Column:
        def score_word(word: Column) -> Column:
            distance = F.levenshtein(word, F.lower(F.lit(search_word)), max_edits)
            return F.struct(distance.alias("distance"), word.alias("matched_word"))

        matches = F.filter(
            F.transform("words", score_word), lambda match: match["distance"] >= 0
        )
        return F.struct(
            F.lit(search_word).alias("search_word"), F.array_min(matches).alias("best")
        )

    best_matches = F.array(*map(find_best_match, dict.fromkeys(search_words)))
    return (
        items.select(
            ITEM_ID_COL,
            ITEM_NAME_COL,
            text.extract_words(F.col(ITEM_NAME_COL)).alias("words"),
        )
        .select(ITEM_ID_COL, ITEM_NAME_COL, F.inline(best_matches))
        .where(F.isnotnull("best"))
        .select(
            "search_word",
            ITEM_ID_COL,
            ITEM_NAME_COL,
            "best.matched_word",
            "best.distance",
        )
    )
