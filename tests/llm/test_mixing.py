"""Test source mixing against iterative quota redistribution and the output word counts."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from stockwright.llm.mixing import assign_cyclic_weights, plan_mix
from stockwright.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, settings

EXTRA_COLUMNS = ", source string, n_chars long"


def expected_source_quotas(sizes: Counter, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = Fraction(sizes.total() - sum(capped.values()), sum(uncapped.values()))
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(5)
    sources = ["hot"] * 400 + ["B"] * 3 + ["a"] * 40 + ["é"] * 150 + [None] * 90
    texts = (
        generate_text(rng, rng.randrange(300)).replace(" th", "\n\tth") for _ in sources
    )
    generated = [(100 + n, text, sources[n]) for n, text in enumerate(texts)]
    edge_cases = [(doc_id, text, "hot") for doc_id, text in EDGE_CASE_DOCS] + [
        (99, None, "wordless")
    ]
    return [
        (doc_id, text, source, len(text or ""))
        for doc_id, text, source in generated + edge_cases
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return make_documents_df(spark, rows, EXTRA_COLUMNS)


@pytest.fixture(scope="module")
def mix(spark, docs):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))


def test_each_source_meets_its_target_word_count(rows, mix):
    sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(split_words(text))
    targets = expected_source_quotas(
        sizes, {"B": 1, "a": 2, "hot": 3, "wordless": 1, "é": 2, None: 3}
    )
    assert targets["a"] == 3 * sizes["a"] and targets["hot"] < sizes["hot"]

    allocations = mix.shares().collect()
    for row in allocations:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += row.taken % max(row.size, 1) > 0
    assert len(allocations) == len(rows) and max(truncated_docs.values()) == 1
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_output_word_counts_match_plan(rows, docs, mix):
    planned_counts = Counter()
    actual_counts = Counter()
    for row in mix.shares().collect():
        planned_counts[row.doc_id] += row.taken
    mixed_df = mix.apply(docs)
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += len(split_words(row.text))
        assert row.n_chars == len(row.text)
        assert any(
            doc_id == row.doc_id and text.startswith(row.text)
            for doc_id, text, _, _ in rows
        )
    assert actual_counts == planned_counts and mixed_df.dtypes == docs.dtypes


def test_plan_is_independent_of_partitioning(docs, mix):
    repartitioned_mix = plan_mix(
        docs.repartition(5), assign_cyclic_weights(docs, (1, 2, 3))
    )
    assert_same_rows(repartitioned_mix.shares(), mix.shares())


def test_truncates_duplicate_rows_equally_and_excludes_unweighted_sources(spark):
    docs = make_documents_df(
        spark, [(1, "a b c d", "x", 7)] * 3 + [(2, "e f g h", "y", 7)], EXTRA_COLUMNS
    )
    weights_df = create_small_dataframe(
        spark, [("x", 1.0)], "source string, weight double"
    )
    mix = plan_mix(docs, weights_df, share=0.5)
    assert_same_rows(
        mix.shares().select("target", "taken"), [(8.0, 2)] * 3 + [(0.0, 0)]
    )
    assert_same_rows(mix.apply(docs).select("text"), [("a b",)] * 3)
