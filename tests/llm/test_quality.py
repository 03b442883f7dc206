"""Test the quality classifier on held-out texts. The low-quality examples are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stockwright.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    make_labelled_dfs,
    generate_text,
)

TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:9] for _ in range(6)),
)


def make_examples(seed: int) -> list[tuple[str, int]]:
    rng = Random(seed)
    texts = [
        generate_text(rng, rng.randint(10, 80), rng.choice(["en", "de"]))
        for _ in range(240)
    ]
    corrupted = [(rng.choice(TEXT_CORRUPTIONS)(text.split()), 0) for text in texts[:60]]
    return corrupted + [(text, 1) for text in texts[60:]]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, 1), ("", 0), ("no label", None), ("no such label", 7)]
    return quality.fit_quality(*make_labelled_dfs(spark, make_examples(1) + edge_cases))


def test_classifies_held_out_texts_accurately(model):
    texts, labels = zip(*make_examples(2), strict=True)
    assert np.mean((model.scores(pa.array(texts)).to_numpy() >= 0.5) == labels) >= 0.98


def test_score_matches_softmax_over_mean_embedding(model):
    texts = pa.array([text or "" for _, text in EDGE_CASE_DOCS])
    for n, score in enumerate(model.scores(texts).to_pylist()):
        buckets, weights = quality._Features(texts.slice(n, 1)).bag()
        exp_logits = np.exp(
            model.output @ (weights @ model.embeddings[buckets]) + model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_scores_long_text_without_truncation(model):
    clean_text = generate_text(Random(3), 20_000)
    scores = model.scores(
        pa.array([clean_text, clean_text + TEXT_CORRUPTIONS[1](clean_text.split()) * 4])
    ).to_pylist()
    assert scores[0] > 0.5 > scores[1]


def test_edge_cases_get_valid_scores_and_blank_texts_score_equally(spark, model):
    scored = quality.with_quality(
        make_documents_df(spark, EDGE_CASE_DOCS), model
    ).collect()
    assert len(scored) == len(EDGE_CASE_DOCS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (1, 2, 3)}) == 1


def test_empty_training_set_yields_neutral_scores(spark):
    empty_model = quality.fit_quality(*make_labelled_dfs(spark, []))
    assert empty_model.scores(pa.array(["", "some text"])).to_pylist() == [0.5, 0.5]
