"""Test that retried tasks send the same rows to the same shuffle partitions.

After an executor is lost, some reducers have read a map task's first attempt while others read
its retry. If the two outputs differ, rows are silently dropped or duplicated.
"""

from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm import prefix_sums, simhash
from stockwright.session import create_small_dataframe
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, settings, collect_tuples


@pytest.fixture(autouse=True)
def several_readers(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def with_nondeterministic_order(df: DataFrame) -> DataFrame:
    """Randomize row order on every task attempt to simulate a shuffle read on a cluster."""

    def permute_rows(batches):
        return (
            batch.take(np.random.default_rng().permutation(len(batch)))
            for batch in batches
        )

    return df.coalesce(2).mapInArrow(permute_rows, df.schema)


def assert_attempts_agree(df: DataFrame) -> None:
    tagged_df = df.withColumn("reader", F.spark_partition_id())
    first_attempt = collect_tuples(tagged_df)
    spark_env = df.sparkSession.sparkContext._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(tagged_df, first_attempt)


def test_prefix_sum_range_assignment_is_stable_across_retries(spark, monkeypatch):
    checkpointed = []
    monkeypatch.setattr(
        prefix_sums, "checkpoint", lambda df: checkpointed.append(df) or df
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        prefix_sums.with_prefix_sums(
            with_nondeterministic_order(spark.range(200)), [], ["id"], n=F.lit(1)
        )
        assert_attempts_agree(checkpointed[0].select("row.id", "range"))


def test_fingerprint_partitioning_is_stable_across_retries(spark):
    texts = [(n, generate_text(Random(n), 5)) for n in range(50)]
    docs = create_small_dataframe(spark, texts + texts[:5], "doc_id long, text string")
    assert_attempts_agree(
        simhash.compute_fingerprints(with_nondeterministic_order(docs))
    )


def test_skewed_bucket_edges_are_independent_of_row_order(spark):
    values = Random(0).sample(range(1 << 16), 1500)
    fingerprints_df = create_small_dataframe(spark, zip(values), "fingerprint long")
    edges_df = simhash.build_similarity_edges(
        with_nondeterministic_order(fingerprints_df),
        simhash.SegmentRing(2),
        tile_rows=2000,
    )
    assert_attempts_agree(edges_df)
