"""Test deobfuscation against exhaustive path search, and toxicity scoring on held-out texts.

The insults and their obfuscated variants are synthetic test data.
"""

from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm import deobfuscation, toxicity
from stockwright.llm.deobfuscation import NGRAM_ORDER, ALPHABET_SIZE
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    make_documents_df,
    make_labelled_dfs,
    generate_text,
)
from tests.support import assert_same_rows

INSULTS = ("idiot", "stupid", "loser", "worthless", "scum")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d,": "stupid,",
    "L0S3R!": "loser!",
    "i d i o t": "idiot",
    "s.c.u.m.": "scum.",
    "5 c u m": "scum",
    "stuuuuupiiid": "stupid",
    "idiiot": "idiot",
    "wor7h-le$$": "worthless",
    "worthlessssss": "worthless",
    "st*pid": "stupid",
    "lo" + "o" * 300 + "ser": "loser",
}


def make_examples(seed: int) -> list[tuple[str, int]]:
    """Generate labelled texts using fixed insults and random variants that share only a stem."""
    rng, examples = Random(seed), []
    for n in range(400):
        words = generate_text(rng, rng.randint(5, 200)).split()
        if n % 4 == 0:
            words += rng.choices([*INSULTS, "grump" + generate_text(rng, 1)], k=2)
        examples.append((" ".join(rng.sample(words, len(words))), int(n % 4 == 0)))
    return examples


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.fit_toxicity(
        *make_labelled_dfs(spark, [*make_examples(1), (None, 0), ("no label", None)])
    )


def is_toxic(model, *texts: str) -> list[bool]:
    return [
        score >= toxicity.THRESHOLD
        for score in model.scores(pa.array(texts)).to_pylist()
    ]


def test_classifies_held_out_texts_accurately(model):
    texts, labels = zip(*make_examples(2), strict=True)
    assert np.mean(np.equal(is_toxic(model, *texts), labels)) >= 0.99


@pytest.mark.parametrize(
    "written", OBFUSCATED_INSULTS, ids=lambda written: written[:20]
)
def test_obfuscated_insult_is_restored_and_detected(model, written):
    text = f"Thing {written}\nerly {written}"
    restored = model.deobfuscator.restore(pa.array([text]))
    assert restored.to_pylist() == [
        "thing {0} erly {0}".format(OBFUSCATED_INSULTS[written])
    ]
    assert is_toxic(model, text) == [True]


def test_deobfuscation_preserves_plain_words_numbers_and_punctuation(model):
    texts = [
        "a b",
        "c thing, (erly) 1337 +1 555-0100 ... ouble! 🌿",
        "",
        generate_text(Random(3), 300),
    ]
    assert model.deobfuscator.restore(pa.array(texts)).to_pylist() == texts


@given(
    st.lists(st.text("ilost1035$!.-*é", min_size=1, max_size=6), min_size=1, max_size=4)
)
@settings(deadline=None, database=None)
def test_viterbi_finds_minimum_cost_path(model, words):
    def compute_decoding_costs(word: str) -> dict[str, float]:
        lattice = deobfuscation._Lattice.of(
            *deobfuscation._encode_words(pa.array([word]))
        )
        min_costs = {}
        for path in product(*(range(a, b) for a, b in pairwise(lattice.arcs))):
            text = "".join(
                chr(code_point)
                for code_point in lattice.writes[list(path)]
                if code_point >= 0
            )
            cost, context = lattice.costs[list(path)].sum(), 0
            for symbol in map(deobfuscation._encode_symbol, text):
                cost += model.deobfuscator.costs[context * ALPHABET_SIZE + symbol]
                context = (
                    (context * ALPHABET_SIZE + symbol)
                    % ALPHABET_SIZE ** (NGRAM_ORDER - 1)
                    if symbol
                    else 0
                )
            min_costs[text[:-1]] = min(cost, min_costs.get(text[:-1], np.inf))
        return min_costs

    restored = model.deobfuscator.restore(pa.array(words)).to_pylist()
    for decoding, costs in zip(
        restored, map(compute_decoding_costs, words), strict=True
    ):
        assert costs[decoding] == pytest.approx(min(costs.values()))


def test_detects_insult_at_any_offset_in_long_letter_spaced_text(model, monkeypatch):
    prefixes = (("thing" * 30)[-length:] for length in range(35, 110))
    texts = [
        ", ".join(map(" ".join, (prefix, "idiot", "erly" * 30))) for prefix in prefixes
    ]
    assert all(is_toxic(model, *texts))

    windowed_result = model.deobfuscator.restore(pa.array(texts))
    monkeypatch.setattr(deobfuscation, "_WINDOW", 1000)
    assert windowed_result == model.deobfuscator.restore(pa.array(texts))


def test_drops_only_toxic_documents_including_long_text_ending_in_insults(spark, model):
    docs = make_documents_df(spark, [*EDGE_CASE_DOCS, (9, LONG_TEXT + " stupid 1diot")])
    assert_same_rows(
        toxicity.drop_toxic(docs, model), make_documents_df(spark, EDGE_CASE_DOCS)
    )
    assert all(
        0 <= row.score <= 1 for row in toxicity.with_toxicity(docs, model).collect()
    )
    restored_df = deobfuscation.with_restored_text(
        docs.where("doc_id IN (1, 5)"), model.deobfuscator
    )
    assert_same_rows(restored_df.select("restored"), [("",), ("two words",)])


def test_model_trained_without_toxic_examples_flags_nothing(spark):
    single_class_model = toxicity.fit_toxicity(
        *make_labelled_dfs(spark, [("harmless", 0)])
    )
    assert is_toxic(single_class_model, "", "idiot") == [False, False]
