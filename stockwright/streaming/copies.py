"""Map-side deduplication to reduce the load on the state store."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key` within each Arrow batch (a few thousand rows), without a shuffle.

    In a streaming query, `dropDuplicates` shuffles every duplicate to the task that owns its key,
    without the partial aggregation Spark applies in batch queries. Running this first limits that
    task to one row per key per Arrow batch, even if a producer repeats a row a billion times.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)
