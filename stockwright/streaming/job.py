"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockwright.session import default_settings, make_unique_name
from stockwright.sources import storage
from stockwright.sources.dataset import Dataset
from stockwright.sources.folder import build_file_stream_options
from stockwright.sources.layout import CORE_TABLES, Table
from stockwright.sources.tables import AppendTable, KeyedTable

BatchWriter = Callable[[DataFrame, int], None]

# Late or duplicate rows can arrive at any time, so no watermark may evict state; keep it on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of the Parquet files arriving in `folder`."""
    reader = spark.readStream.schema(table.schema).options(
        **build_file_stream_options(files_per_batch)
    )
    return reader.parquet(storage.literal(folder))


def read_parquet_streams(spark: SparkSession, input_dir: str) -> Dataset:
    """Return a Dataset that streams each table from the Parquet files in `<input_dir>/<table>`."""
    tables = {table.name: table for table in CORE_TABLES}
    return Dataset(
        lambda name: read_parquet_stream(spark, f"{input_dir}/{name}", tables[name])
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in `folder`.

    Restarting with the same folder resumes from the checkpoint. The tables detect replayed batches,
    so each row is written exactly once. With a trigger `interval` such as "1 minute", the job runs
    until stopped; without one, it processes the available data and terminates.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of its last completed batch."""

    def _start(
        self, stream: DataFrame, write_batch: BatchWriter, output_mode: str = "append"
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def _start_stateful(
        self,
        stream: DataFrame,
        table: AppendTable | KeyedTable,
        write_batch: BatchWriter,
        output_mode: str,
    ) -> StreamingQuery:
        """Start a stateful query that writes each batch to `table` using `write_batch`."""

        def write_or_replay(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # The batch is already written, but it must be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, batch_id)

        with default_settings(self.spark, STATE_SETTINGS):
            return self._start(stream, write_or_replay, output_mode)

    @contextmanager
    def _adaptive(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield a stateful query's batch in the job's own session, where AQE can split skewed joins."""
        view = make_unique_name("batch")
        batch_df.createGlobalTempView(view)
        try:
            yield self.spark.table(
                f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view)
