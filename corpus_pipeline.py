"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.llm import exact_dedup, queries, simhash, toxicity
from stockwright.session import make_work_folder_path
from stockwright.sources import storage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates with SimHash, keeping the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Upsampled copies keep their original id."""
    return queries.plan_weighted_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written to the shared work directory and read back, then deleted once
    the next stage completes.
    """
    docs = queries.table(spark, sf_dir, "documents")
    work_dir = make_work_folder_path(spark, "corpus")
    previous_path = None
    for name, stage in STAGES:
        output_path = storage.write_managed_folder(
            stage(spark, docs, sf_dir), work_dir, name
        )
        if previous_path:
            storage.delete_managed_folder(spark, previous_path)
        docs = spark.read.parquet(storage.literal(output_path))
        previous_path = output_path
    return docs
