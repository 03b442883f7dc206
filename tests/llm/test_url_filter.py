"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

import re
from random import Random

from pyspark.sql import functions as F

from stockwright.llm import bloom_cascade
from stockwright.llm.bloom_cascade import BloomCascade
from stockwright.llm.queries import URL_RULES
from stockwright.llm.url_filter import apply_url_rules
from stockwright.session import create_small_dataframe
from tests.llm.corpus import ascii_lower, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com/",
    "http://example.com",
    "http://example.com?/en/",
    "http://notexample.com/en/a",
    "HTTP://WWW.Example.COM/en/a?b#c",
    "http://example.com/EN/",
    "http://example.com:80/en/",
    "http://Ü.net/es/\n",
    "http://a.org/?to=http://b.net/fr/",
    *["http://" + "a." * 5000 + "net/fr/" + "x" * 100_000] * 2,
]


def brute_force_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = ascii_lower(host_and_path.partition("/")[0])
    path = host_and_path[len(host) :]
    matches = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if domain and f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matches, default=(None, "allow"))[-2:]


def pages(spark, urls):
    return with_conflicting_columns(
        create_small_dataframe(spark, zip(urls), "url string")
    )


def test_applies_longest_matching_rule_without_join_or_python_udf(spark):
    rng = Random(8)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "org"], k=rng.randint(1, 4)))
        return host, "/".join(["", *rng.choices("xy", k=rng.randrange(4))])

    rules = [*URL_RULES, (None, "/", "block")]
    rules += [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    urls = EDGE_CASE_URLS + [
        "https://" + "".join(generate_host_and_path()) for _ in range(1500)
    ]
    verdicts_df = apply_url_rules(
        pages(spark, urls), create_small_dataframe(spark, rules, RULES_SCHEMA)
    )
    result_df = verdicts_df.select("url", "host", "path", "rule", "verdict")
    assert_same_rows(result_df, [brute_force_verdict(url, rules) for url in urls])
    assert not re.search("Join|Exchange|Python|Arrow", get_executed_plan(result_df))


def test_uses_default_verdict_when_rules_are_empty(spark):
    verdicts_df = apply_url_rules(
        pages(spark, EDGE_CASE_URLS),
        create_small_dataframe(spark, [], RULES_SCHEMA),
        default="block",
    )
    assert_same_rows(
        verdicts_df.select("rule", "verdict"), [(None, "block")] * len(EDGE_CASE_URLS)
    )


def test_bloom_cascade_is_exact_with_undersized_filters(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_FILTER_BITS", 6144)
    universe_df = spark.range(40_000, numPartitions=2).withColumn(
        "key", F.col("id").cast("string")
    )
    is_member = F.col("id") % 40 == 0
    cascade = BloomCascade.of(universe_df.where(is_member), universe_df)
    assert len(cascade.levels) >= 4
    assert universe_df.where(cascade.holds(F.col("key")) != is_member).isEmpty()
