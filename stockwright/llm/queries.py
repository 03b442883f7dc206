"""Queries that run the operators on a directory of tables with their production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `pages` (page_id, url) and `embeddings` (vec_id, embedding), each as `<name>.parquet`.
Labels of `held_out` rows are excluded from training, so those rows measure classifier accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm import (
    exact_dedup,
    language_id,
    mixing,
    packing,
    quality,
    simhash,
    token_files,
    toxicity,
    url_filter,
    vector_search,
)
from stockwright.llm.tokenizing import TextEncoder, get_tokenizer_path
from stockwright.session import create_small_dataframe, make_work_folder_path

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag rows in the held-out fold. Rows with a null doc_id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _load_training_labels(spark: SparkSession, sf_dir: str, column: str) -> DataFrame:
    labels = table(spark, sf_dir, "labels").where(~_is_held_out())
    return labels.select("doc_id", F.col(column).alias("label"))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(), "score", predicted)


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the 4096-token sequences and the CRC-32 of its token ids."""
    encoder = TextEncoder(get_tokenizer_path("word_bpe_49k.json"), end_id=2)
    chunks = packing.chunk_documents(docs, encoder)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the documents and training labels in `sf_dir`."""
    labels = _load_training_labels(spark, sf_dir, "toxic")
    return toxicity.fit_toxicity(table(spark, sf_dir, "documents"), labels)


def plan_weighted_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 1, 2, 3."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return one row per chunk."""
    return build_packing_layout(table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = table(spark, sf_dir, "documents")
    model = quality.fit_quality(docs, _load_training_labels(spark, sf_dir, "quality"))
    return _select_predictions(quality.with_quality(docs, model), QUALITY_THRESHOLD)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = url_filter.apply_url_rules(table(spark, sf_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    groups = exact_dedup.exact_duplicate_groups(spark, f"{sf_dir}/documents.parquet")
    return groups.withColumnRenamed("digest", "text_sha256").drop("locator")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, sf_dir, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", hex_fingerprint, "component_id")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each vec_id divisible by 100."""
    vectors = vector_search.quantize(table(spark, sf_dir, "embeddings"))
    index = vector_search.build_index(vectors)
    return vector_search.search(index, vectors.where("vec_id % 100 = 0"), k=10)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read them back to build an index."""
    folder = make_work_folder_path(spark, "token_files")
    encoder = TextEncoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    token_files.write_token_files(table(spark, sf_dir, "documents"), folder, encoder)
    stored_docs = token_files.read_token_files(spark, folder)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = table(spark, sf_dir, "documents")
    scored = toxicity.with_toxicity(docs, train_toxicity_model(spark, sf_dir))
    return _select_predictions(scored, toxicity.THRESHOLD)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = table(spark, sf_dir, "documents")
    held_out = _is_held_out(folds=4, fold=2)
    labels = docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    predictions = language_id.with_language(
        docs, language_id.fit_languages(docs, labels)
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix."""
    return plan_weighted_mix(table(spark, sf_dir, "documents")).shares()
