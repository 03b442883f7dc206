"""Test prefix sums, sampling, flat batches and tokenization against naive implementations."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stockwright.llm import tokenizing
from stockwright.llm.batches import (
    EncodedWords,
    from_code_points,
    iter_text_batches,
    to_code_points,
)
from stockwright.llm.prefix_sums import with_prefix_sums
from stockwright.llm.sampling import SampleSize, collect_labelled_sample
from stockwright.llm.tokenizing import TextEncoder, get_tokenizer_path
from stockwright.session import create_small_dataframe
from tests import support
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_DOCS,
    WORD_BPE,
    make_labelled_dfs,
    generate_text,
    expected_token_bytes,
    split_words,
)

EDGE_CASE_FRAGMENTS = [
    *"aZéßÿµª İΣ.,'\n\r\t09! \u0085 　́🌿",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), max_size=5
)


def test_prefix_sums_handle_hot_key_spanning_partitions(spark):
    rng = Random(1)
    keys = (rng.choice(["hot", "hot", None, str(n % 9)]) for n in range(3000))
    rows = [(key, n, n % 7 or None) for n, key in enumerate(keys)]
    running_totals, expected = Counter(), []
    for key, position, value in rows:
        expected.append((key, position, value, running_totals[key]))
        running_totals[key] += value or 0

    input_df = create_small_dataframe(
        spark, rng.sample(rows, 3000), "key string, place int, value int"
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sums_df = with_prefix_sums(input_df, ["key"], ["place"], earlier=F.col("value"))
        support.assert_same_rows(sums_df, expected)
        assert (
            sums_df.where("key = 'hot'")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )


def test_sample_respects_size_limits_and_ignores_duplicates_and_partitioning(spark):
    examples = (
        [(f"text {n}", 0) for n in range(200)] + [("copy", 1)] * 300 + [("x" * 999, 1)]
    )
    docs, labels = make_labelled_dfs(
        spark, [*examples, (None, 2), ("y" * 999, 3), ("no label", None)]
    )
    size = SampleSize(rows=10, bytes=500)
    sample = collect_labelled_sample(docs, labels, size)
    assert Counter(sample.labels) == {0: 10, 1: 1, 2: 1, 3: 1}
    assert sample.population == {0: 200, 1: 2, 2: 1, 3: 1}
    assert sample.odds_correction() == pytest.approx(np.log(2 / 20))
    assert collect_labelled_sample(docs.repartition(5), labels, size) == sample


@given(TEXTS)
@settings(deadline=None, database=None)
def test_flat_batches_preserve_words_and_characters(texts):
    batch = pa.array(["left out", *texts])[1:]
    assert EncodedWords.of(batch).joined().to_pylist() == [
        " ".join(split_words(text)) for text in texts
    ]
    code_points, offsets = to_code_points(batch)
    assert from_code_points(code_points, offsets, code_points >= 0).to_pylist() == texts
    assert [
        text for chunk in iter_text_batches(batch, 7) for text in chunk.to_pylist()
    ] == texts


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_chunked_encoding_matches_full_text_encoding_despite_cache_eviction(
    name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2000)
    encoder = TextEncoder(get_tokenizer_path(name), end_id=2)

    def check_encoding(texts):
        encoded = encoder.encode_to_binary(pa.array(texts, pa.string())).to_pylist()
        assert encoded == [expected_token_bytes(name, text, 2) for text in texts]

    assert encoder._may_cut
    check_encoding(
        [text or "" for _, text in EDGE_CASE_DOCS]
        + [generate_text(Random(2), 500, "de").title()]
    )
    settings(deadline=None, database=None, max_examples=300)(
        given(TEXTS)(check_encoding)
    )()


def test_encoder_skips_chunking_when_it_would_change_token_ids(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    text = "One, two.\nThree"
    ids, _ = TextEncoder(path, end_id=0).encode(pa.array([text]))
    assert ids.tolist() == [*tokenizer.encode(text).ids, 0]
