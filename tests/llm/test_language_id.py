"""Test cross-parsing against substring search, and language identification on held-out texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stockwright.llm.language_id import (
    LanguageModel,
    SuffixAutomaton,
    fit_languages,
    normalize_letters,
    with_language,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    make_documents_df,
    make_labelled_dfs,
    generate_text,
)


def make_examples(seed: int) -> list[tuple[str, str]]:
    rng = Random(seed)
    languages = [*SYLLABLES] * 15 + ["en"] * 150
    return [(generate_text(rng, rng.randint(5, 150), lang), lang) for lang in languages]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "en"), ("no label", None), ("12 34", "digits")]
    return fit_languages(
        *make_labelled_dfs(spark, make_examples(1) + edge_cases, "string")
    )


@given(
    st.text("abc", max_size=40),
    st.text("abcd", min_size=1, max_size=40),
    st.integers(1, 50),
)
@example("a" * 7, "a" * 40, 3)
@settings(deadline=None, database=None, max_examples=600)
def test_phrases_are_longest_matches_in_reference_text(reference, text, chunk_size):
    expected_starts = [0]
    for end in range(1, len(text)):
        if text[expected_starts[-1] : end + 1] not in reference:
            expected_starts.append(end)
    data = np.frombuffer(text.encode(), np.uint8)
    start_mask = SuffixAutomaton.of(reference.encode()).phrase_starts(data, chunk_size)
    assert np.flatnonzero(start_mask).tolist() == expected_starts


def test_long_match_counts_as_single_phrase():
    text = generate_text(Random(4), 2000)
    encoded = f" {text} ".encode()
    middle = len(encoded) // 512 * 256
    references = {
        "halves": encoded[middle:] + b"#" + encoded[:middle],
        "whole": encoded + b"#",
    }
    model = LanguageModel(
        {lang: SuffixAutomaton.of(data) for lang, data in references.items()}
    )
    (prediction,) = model.predict(pa.array([text])).to_pylist()
    assert prediction == {
        "lang_pred": "whole",
        "score": pytest.approx(1 / (1 + np.exp(1 - 2))),
    }


def test_normalization_lowercases_and_collapses_non_letters():
    normalized = normalize_letters(pa.array(["Ça, 12 ВОТ!", "", "..."]))
    assert normalized.to_pylist() == [" ça вот ", " ", " "]


def test_classifies_held_out_texts_despite_class_imbalance(model):
    texts, languages = zip(*make_examples(2), strict=True)
    assert list(model.automata) == sorted(SYLLABLES)
    assert model.predict(pa.array(texts)).field("lang_pred").to_pylist() == list(
        languages
    )


def test_prediction_uses_full_text_and_is_independent_of_batching(model):
    rng = Random(3)
    texts = pa.array(
        [
            generate_text(rng, 5000) + " " + generate_text(rng, 9000, "fr"),
            "er",
            "le on ed",
        ]
    )
    batch_predictions = model.predict(texts).to_pylist()
    assert batch_predictions[0]["lang_pred"] == "fr"
    assert batch_predictions == [
        model.predict(texts.slice(n, 1))[0].as_py() for n in range(3)
    ]


def test_documents_without_letters_are_undetermined(spark, model):
    predictions = with_language(
        make_documents_df(spark, EDGE_CASE_DOCS), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_DOCS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        2,
        3,
        -(2**62),
    }


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_model = fit_languages(
        *make_labelled_dfs(spark, [("same", "b"), ("same", "a")], "string")
    )
    assert tied_model.predict(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "a", "score": 0.5}
    ]
    empty_model = fit_languages(*make_labelled_dfs(spark, [], "string"))
    assert empty_model.predict(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]
