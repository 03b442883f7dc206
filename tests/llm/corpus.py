"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockwright.llm.tokenizing import get_tokenizer_path
from stockwright.session import create_small_dataframe

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

SYLLABLES = {
    "de": "sch ung keit ein ach lich ver ü ß en er ge".split(),
    "en": "th ing er ed ly wh ou tion an st ea ble".split(),
    "fr": "eau é oi ment que ç ai ier è le on re".split(),
    "ru": "ов ни ст пр ка ло ть ен ра щи".split(),
}

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key group doc ids size rank range place value start length offset score words hash at "
    "identity locator digest others piece nth epoch epochs kept count host rule a.b a`b"
).split()


def generate_text(rng: Random, num_words: int, language: str = "en") -> str:
    """Generate text from random words of one to three syllables."""
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


LONG_TEXT = generate_text(Random(0), 30_000)

# Null, empty, blank and very long texts, a null id, a duplicate row, and an id with two texts.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "Two  words"),
    (6, "ÄRGER im Büro 　 naïve 🌿 中文 \x00 end"),
    (7, "said twice over and over"),
    (7, "said twice over and over"),
    (8, "one id, first text"),
    (8, "the same id with another text"),
    (None, "this one has no id at all"),
    (-(2**62), "12345 !!! ---"),
    (2**62, LONG_TEXT),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with doc_id, text, `extra_schema` and conflicting columns."""
    base_df = create_small_dataframe(
        spark, rows, f"doc_id long, text string{extra_schema}"
    )
    return with_conflicting_columns(base_df).coalesce(3)


def make_labelled_dfs(
    spark: SparkSession, examples: list[tuple], label_type: str = "int"
) -> list[DataFrame]:
    """Build the document and label DataFrames from (text, label) pairs."""
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    docs = make_documents_df(spark, enumerate(text for text, _ in examples))
    return [
        docs,
        create_small_dataframe(spark, labels, f"doc_id long, label {label_type}"),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@cache
def tokenizer(name: str) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def expected_token_bytes(name: str, text: str | None, eos_id: int) -> bytes:
    """Return the reference token ids for the full text, plus `eos_id`, as little-endian uint32."""
    token_ids = tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, eos_id], "<u4").tobytes()
