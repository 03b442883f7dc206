"""Allow or block URLs using host and path rules, without joining the corpus to the rules.

A rule's key is its host concatenated with its path. A URL's lookup keys combine its host suffixes
with its path prefixes. A Bloom filter cascade built over the keys of all URLs determines exactly
which keys match a rule, and a second cascade built over the rules determines which of those block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.bloom_cascade import BloomCascade
from stockwright.llm.text import lower_ascii, null_to_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add `host` (ASCII-lowercased) and `path` from `url`; both are empty if it has no "://"."""
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": host, "path": path}).withColumn(
        "host", lower_ascii("host")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Apply `rules` (host, path, verdict) to `pages` (url), adding host, path, rule and verdict.

    A rule matches its host and all subdomains when its path, which must be empty or start with "/",
    is a prefix of the URL's path. The longest match takes precedence, with ties broken by the longer
    host. A rule listed with both verdicts blocks, and rules without a host are ignored. If no rule
    matches (e.g. a null URL), `rule` is null and `verdict` is `default`. Duplicate rows are kept.

    The cascade is exact only for these pages, so they must not change before the result is read.
    """
    rules = rules.select(
        lower_ascii("host").alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    ).where("host != ''")
    keyed_rules = rules.withColumn("key", F.concat("host", "path"))
    parsed_pages = with_host_and_path(pages)
    lookup_keys = _build_rule_lookup_keys(rules)

    rule_cascade = BloomCascade.of(
        keyed_rules, parsed_pages.select(F.explode(lookup_keys["key"]).alias("key"))
    )
    block_cascade = BloomCascade.of(
        keyed_rules.where(F.col("verdict") == BLOCK), keyed_rules
    )

    longest_match = F.array_max(
        F.filter(lookup_keys, lambda candidate: rule_cascade.holds(candidate["key"]))
    )["key"]
    verdict = F.when(F.isnull("rule"), default).when(
        block_cascade.holds(F.col("rule")), BLOCK
    )
    return parsed_pages.withColumn("rule", longest_match).withColumn(
        "verdict", verdict.otherwise(ALLOW)
    )


def _build_rule_lookup_keys(rules: DataFrame) -> Column:
    """Build a URL's lookup keys, one per distinct (host label count, path length) in `rules`.

    Each is a struct of (key length, host length, key), so the keys sort by match precedence.
    """
    rule_shapes = (
        rules.select(F.size(F.split("host", r"\.")), F.length("path"))
        .distinct()
        .collect()
    )
    shapes_sql = ", ".join(
        f"array({label_count}, {path_length})"
        for label_count, path_length in rule_shapes
    )

    def build_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        key = F.concat(host_suffix, F.left("path", shape[1]))
        return F.struct(F.length(key), F.length(host_suffix), key.alias("key"))

    return F.transform(
        F.expr(f"array({shapes_sql})").cast("array<array<int>>"), build_key
    )
