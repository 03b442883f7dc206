"""Parquet tables with exactly-once batch writes.

Each write goes to its own folder and is committed only once Spark adds the `_SUCCESS` marker. An
interrupted write therefore leaves the table unchanged, a replayed batch is recognised by its ID,
and no file is ever overwritten or deleted. Each table supports a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators.joins import (
    broadcast_if_small,
    build_key_range_filter,
    union_all,
)
from stockwright.session import checkpoint, checkpoint_and_count, create_small_dataframe
from stockwright.sources import storage


class _CommittedFolders:
    """The committed `<kind>-<number>-<random>` folders under one parent folder."""

    def __init__(self, spark: SparkSession, parent: str, kind: str):
        self.spark = spark
        self.parent = parent
        self.kind = kind

    def by_number(self, number: int | None = None) -> dict[int, str]:
        number_glob = "*" if number is None else f"{number:010d}"
        markers = storage.glob(
            self.spark, self.parent, f"{self.kind}-{number_glob}-*/_SUCCESS"
        )
        folders = [marker.rpartition("/")[0] for marker in markers]
        return {int(folder.rsplit("-", 2)[1]): folder for folder in folders}

    def write(
        self, df: DataFrame, number: int, partition_by: str | None = None
    ) -> None:
        folder = f"{self.parent}/{self.kind}-{number:010d}-{uuid.uuid4().hex}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder, partitionBy=partition_by)


def _read_parquet_folders(
    spark: SparkSession, folders: Sequence[str], schema: str | None
) -> DataFrame:
    if schema and not folders:
        return create_small_dataframe(spark, [], schema)
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(*map(storage.literal, folders), recursiveFileLookup=True)


class AppendTable:
    """An append-only table. If no schema is given, the batch schemas are merged on read."""

    def __init__(self, spark: SparkSession, folder: str, schema: str | None = None):
        self.spark, self.schema = spark, schema
        self._batches = _CommittedFolders(spark, folder, "batch")

    def batches(self) -> set[int]:
        """Return the IDs of the committed batches."""
        return set(self._batches.by_number())

    def has_batch(self, batch_id: int) -> bool:
        """Check whether the batch has been committed."""
        return bool(self._batches.by_number(batch_id))

    def append(
        self, df: DataFrame, batch_id: int, partition_col: Column | None = None
    ) -> None:
        """Write the batch unless it is already committed, partitioned by `partition_col` if set."""
        if self.has_batch(batch_id):
            return
        if partition_col is None:
            self._batches.write(df, batch_id)
        else:
            partitioned_df = df.withColumn("part", partition_col).hint(
                "rebalance", "part"
            )
            self._batches.write(partitioned_df, batch_id, "part")

    def read_parts(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions from all committed batches. No other files are opened."""
        committed = set(self._batches.by_number().values())
        pattern = f"*/part={{{','.join(map(str, partitions))}}}"
        matches = storage.glob(self.spark, self._batches.parent, pattern)
        folders = [
            folder for folder in matches if folder.rpartition("/")[0] in committed
        ]
        return _read_parquet_folders(self.spark, folders, self.schema)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all committed batches, or only `batch_id` if given."""
        committed = self._batches.by_number(batch_id)
        folders = (
            list(committed.values()) if batch_id is None else [committed[batch_id]]
        )
        return _read_parquet_folders(self.spark, folders, self.schema)


class StreamTable(AppendTable):
    """An `AppendTable` for many micro-batches, which must arrive in batch ID order.

    Every `merge_every` batches are compacted into one folder of well-sized files. A full read opens
    only those folders and later batches; the original batches can be left to a retention policy.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, merge_every: int = 64
    ):
        super().__init__(spark, folder, schema)
        self.merge_every = merge_every
        self._merged = _CommittedFolders(spark, folder, "merged")

    def append(
        self, df: DataFrame, batch_id: int, partition_col: Column | None = None
    ) -> None:
        """Write the batch and compact when due. If a compaction is missed, the next catches up."""
        super().append(df, batch_id, partition_col)
        if (batch_id + 1) % self.merge_every == 0 and (
            uncompacted := self._current()[1]
        ):
            combined_df = _read_parquet_folders(
                self.spark, list(uncompacted.values()), self.schema
            )
            self._merged.write(combined_df.hint("rebalance"), max(uncompacted))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all committed batches, or only `batch_id` if given."""
        if batch_id is not None:
            return super().read(batch_id)
        compacted, uncompacted = self._current()
        return _read_parquet_folders(
            self.spark, [*compacted.values(), *uncompacted.values()], self.schema
        )

    def _current(self) -> tuple[dict[int, str], dict[int, str]]:
        """Return the compacted folders, keyed by last batch ID, and the batches after them."""
        compacted = self._merged.by_number()
        last_compacted_id = max(compacted, default=-1)
        return compacted, {
            n: folder
            for n, folder in self._batches.by_number().items()
            if n > last_compacted_id
        }


class KeyedTable:
    """A merge-on-read table with upserts by key, at a cost proportional to the size of the change.

    It consists of a snapshot and a change log. After `max_changes` changes a new snapshot is
    written; older folders are then no longer read and can be left to a storage retention policy.
    Snapshots are ordered by `sorted_by`, so a `lookup` or a filter skips most of their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 32,
        sorted_by: Sequence[Column | str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.sorted_by = sorted_by
        self.keys = list(keys)
        self.max_changes = max_changes
        self._snapshots = _CommittedFolders(spark, folder, "snapshot")
        self._changes = _CommittedFolders(spark, folder, "change")

    def initialise(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has a snapshot."""
        if not self._snapshots.by_number():
            self._write_snapshot(df, 0)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._read_only(lambda df: df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df`, which may use any of the table's columns."""
        keys_df = broadcast_if_small(keys_df)
        is_bigint_key = [dtype for _, dtype in keys_df.dtypes] == ["bigint"]
        range_filter = build_key_range_filter(keys_df) if is_bigint_key else F.lit(True)
        return self._read_only(
            lambda df: df.where(range_filter)
            .join(keys_df, keys_df.columns, "semi")
            .select(*df.columns)
        )

    def _read_only(self, filter_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read current rows, applying `filter_rows` before the change log join, which may shuffle."""
        snapshot_folders, change_folders, _ = self._current()
        snapshot_df = filter_rows(
            _read_parquet_folders(self.spark, snapshot_folders, self.schema)
        )
        if not change_folders:
            return snapshot_df
        metadata_schema = "_version bigint, _is_row boolean, _replaces boolean"
        changes_df = _read_parquet_folders(
            self.spark, change_folders, f"{self.schema}, {metadata_schema}"
        )
        replaced_keys_df = changes_df.where("_replaces").select(
            F.struct(*self.keys).alias("_key"), F.col("_version").alias("_replaced_in")
        )
        is_superseded = (F.struct(*self.keys) == F.col("_key")) & (
            F.zeroifnull("_version") < F.col("_replaced_in")
        )
        combined_df = union_all([snapshot_df, filter_rows(changes_df.where("_is_row"))])
        return combined_df.join(replaced_keys_df, is_superseded, "anti").select(
            *snapshot_df.columns
        )

    def has_batch(self, batch_id: int) -> bool:
        """Check whether the batch has been applied."""
        return batch_id < self._current()[2]

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `df`, which must have one row per key, replacing all existing rows for its keys.

        Batch IDs start at 0 and must arrive in order; an already applied batch is ignored.
        """
        self._write_change(_with_change_flags(df, is_row=True, replaces=True), batch_id)

    def replace(
        self, keys_df: DataFrame, df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Atomically delete all rows with the given distinct keys and insert `df`."""
        tombstones_df = _with_change_flags(
            keys_df.select(*self.keys), is_row=False, replaces=True
        )
        self._write_change(
            union_all(
                [_with_change_flags(df, is_row=True, replaces=False), tombstones_df]
            ),
            batch_id,
        )

    def differing(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` (one per key) that would change the table if upserted."""
        df = checkpoint(df)
        existing_df = self.lookup(df.select(*self.keys))
        unique_df = (
            existing_df.groupBy(F.struct(*df.columns).alias("_stored"))
            .count()
            .where("count = 1")
        )
        return df.join(unique_df, F.struct(*df.columns) == F.col("_stored"), "anti")

    def merge(self, df: DataFrame) -> int:
        """Upsert only new or changed rows and return their count. Skip the write if it is zero."""
        changed_df, changed_count = checkpoint_and_count(self.differing(df))
        if changed_count:
            self.upsert(changed_df)
        return changed_count

    def _current(self) -> tuple[list[str], list[str], int]:
        """Return the latest snapshot folder (if any), later change folders and the table version."""
        snapshots = self._snapshots.by_number()
        snapshot_version = max(snapshots, default=0)
        changes = {
            n: folder
            for n, folder in self._changes.by_number().items()
            if n > snapshot_version
        }
        snapshot_folders = [snapshots[snapshot_version]] if snapshots else []
        return (
            snapshot_folders,
            list(changes.values()),
            max(changes, default=snapshot_version),
        )

    def _write_change(self, change_df: DataFrame, batch_id: int | None) -> None:
        _, change_folders, current_version = self._current()
        version = current_version + 1 if batch_id is None else batch_id + 1
        if version <= current_version:
            return
        self._changes.write(
            change_df.withColumn("_version", F.lit(version).cast("bigint")), version
        )
        if len(change_folders) + 1 >= self.max_changes:
            self._write_snapshot(self.read(), version)

    def _write_snapshot(self, df: DataFrame, version: int) -> None:
        self._snapshots.write(
            df.orderBy(*self.sorted_by) if self.sorted_by else df, version
        )


def _with_change_flags(df: DataFrame, is_row: bool, replaces: bool) -> DataFrame:
    return df.withColumns({"_is_row": F.lit(is_row), "_replaces": F.lit(replaces)})
