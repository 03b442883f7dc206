"""Exact deduplication as a stateful stream over Parquet files, using only DataFrame operations.

State is stored on disk and never expires. For each digest it holds the id and the locator (file
path and row index) of the first document seen. A later document with the same digest is a hit,
i.e. a duplicate candidate. Both texts are then fetched and compared in full, so a hash collision
never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockwright.llm.text import lower_ascii
from stockwright.operators.joins import broadcast_if_small, join_summary, union_all
from stockwright.session import checkpoint, make_work_folder_path
from stockwright.sources import storage
from stockwright.sources.folder import build_file_stream_options
from stockwright.sources.tables import AppendTable
from stockwright.streaming.job import StreamJob

HITS_PER_TASK = 256

_BLOCK_ROWS = 4096
_SOURCE_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file: string, row: long>"
# `variant` is null if the text matches the first text with its digest; otherwise it holds the text.
_LEDGER_SCHEMA = f"doc_id long, locator {_LOCATOR_TYPE}, digest string, first_id long, variant string"


def sha256(text: Column) -> Column:
    """Return the SHA-256 of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def _build_locator(scan_df: DataFrame) -> Column:
    metadata = scan_df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _place(locator: Column) -> tuple[Column, Column]:
    """Split a locator into its block of consecutive rows and the row offset within that block."""
    block = F.struct(
        locator["file"].alias("file"), F.floor(locator["row"] / _BLOCK_ROWS)
    )
    return block, (locator["row"] % _BLOCK_ROWS).cast("short")


def _filter_by_locators(scan_df: DataFrame, locators: DataFrame, how: str) -> DataFrame:
    """Filter a Parquet scan with a "semi" or "anti" join on the `locator` column of `locators`.

    Grouping by block reduces each locator to a few bytes, so up to about 25 million can be
    broadcast without shuffling the texts. Larger inputs fall back to a shuffle join.
    """
    block, offset = _place(F.col("locator"))
    blocks = broadcast_if_small(
        locators.groupBy(block.alias("block")).agg(F.collect_set(offset).alias("rows"))
    )
    block, offset = _place(_build_locator(scan_df))
    join_condition = (block == blocks["block"]) & F.array_contains(
        blocks["rows"], offset
    )
    return scan_df.join(blocks, join_condition, how)


class ExactDeduplicator(StreamJob):
    """Streaming job that groups documents from incoming files by identical text.

    Texts are compared after lowercasing A-Z, and null is treated as empty. Files must not be
    modified once they have been read, because the locators reference their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(spark, folder, interval)
        self._digest = digest
        self.ledger = AppendTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def start(self, path: str, files_per_batch: int | None = None) -> StreamingQuery:
        """Start streaming documents (doc_id, text) from a Parquet file or folder.

        Each micro-batch rereads the files containing the first occurrences of its hits. By default
        all available files therefore form one batch, so a backlog of any size is read only twice.
        """
        parent, slash, name = storage.literal(path.rstrip("/")).rpartition("/")
        # The file stream source accepts a single file only as a glob pattern.
        pattern = f"{parent}{slash}{{{name}}}"
        reader = self.spark.readStream.schema(_SOURCE_SCHEMA)
        docs = reader.options(**build_file_stream_options(files_per_batch)).parquet(
            pattern
        )
        # Order by batch time first, so later batches never change a digest's minimum arrival.
        batch_time = F.current_timestamp().alias("batch_time")
        arrival = F.struct(batch_time, "doc_id", _build_locator(docs).alias("locator"))
        # Both branches below reuse this shuffle, so each text is read and hashed once.
        arrivals = docs.select(
            self._digest(lower_ascii("text")).alias("digest"), arrival.alias("arrival")
        ).repartition("arrival")
        states = arrivals.groupBy("digest").agg(
            F.min("arrival").alias("first"), F.count(F.lit(1)).alias("seen")
        )
        combined = union_all([arrivals, states.where("seen > 1")])
        return self._start_stateful(combined, self.ledger, self._store, "update")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._adaptive(batch_df) as df:
            checkpointed = checkpoint(df)
        arrivals = checkpointed.where("seen IS NULL").select("digest", "arrival.*")
        states = checkpointed.where("seen IS NOT NULL").select(
            "digest", "first", "seen"
        )
        joined = arrivals.join(broadcast_if_small(states), "digest", "left")
        is_hit = F.expr("seen IS NOT NULL AND locator != first.locator")
        first_seen = joined.where(~is_hit).selectExpr(
            "doc_id", "locator", "digest", "doc_id AS first_id"
        )
        self.ledger.append(
            union_all([first_seen, self._verified(joined.where(is_hit))]), batch_id
        )

    def _verified(self, hits: DataFrame) -> DataFrame:
        """Compare each hit byte for byte with its digest's first text and return the ledger rows.

        Only these texts are shuffled. The hits of a digest are salted into buckets, and the first
        text is replicated to each bucket.
        """
        salt = F.pmod(
            F.xxhash64("locator"), F.ceil(F.col("seen") / HITS_PER_TASK)
        ).alias("lot")
        to_fetch = checkpoint(
            union_all(
                [
                    hits.select(
                        "digest", salt, "doc_id", "locator", F.lit(True).alias("is_hit")
                    ),
                    hits.select(
                        "digest", salt, "first.doc_id", "first.locator"
                    ).distinct(),
                ]
            )
        )
        files = [
            unquote(file)
            for (file,) in to_fetch.select("locator.file").distinct().collect()
        ]
        texts = self.spark.read.schema(_SOURCE_SCHEMA).parquet(
            *map(storage.literal, files)
        )
        fetched = (
            _filter_by_locators(texts, to_fetch, "semi")
            .select(_build_locator(texts).alias("locator"), "text")
            .join(to_fetch, "locator")
        )

        window = Window.partitionBy("digest", "lot").orderBy(
            F.asc_nulls_first("is_hit")
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_collision = F.col("text") != F.first("text").over(running_window)
        return (
            fetched.withColumn("text", lower_ascii("text"))
            .withColumn("first_id", F.first("doc_id").over(running_window))
            .withColumn("variant", F.when(is_collision, F.col("text")))
            .where("is_hit")
            .select("doc_id", "locator", "digest", "first_id", "variant")
        )

    def read(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, digest and locator for each processed row.

        Exactly one row per duplicate group is kept: the one with the largest doc_id, with nulls
        ranked lowest. Ties go to the last row in file order.
        """
        members = self.ledger.read().withColumn(
            "class", F.struct("digest", "first_id", "variant")
        )
        sort_key = F.struct("doc_id", "locator")
        groups = members.groupBy("class").agg(
            F.max(sort_key).alias("keeper"), F.count(F.lit(1)).alias("group_size")
        )
        canonical = F.coalesce("keeper", sort_key)
        return join_summary(
            members, groups.where("group_size > 1"), "class", "left"
        ).select(
            "doc_id",
            canonical["doc_id"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (canonical == sort_key).alias("kept"),
            "digest",
            "locator",
        )


def exact_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Run a new `ExactDeduplicator` once over a Parquet file or folder and return its result."""
    job = ExactDeduplicator(spark, make_work_folder_path(spark, "exact_dedup"))
    job.start(path).awaitTermination()
    return job.read()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` (doc_id, text) by text, preserving all columns.

    The stream requires a file source, so `docs` is first staged in the shared folder unless it is
    a direct Parquet scan.
    """
    spark = docs.sparkSession
    path = _get_parquet_path(docs)
    if path is None:
        docs.write.parquet(path := make_work_folder_path(spark, "documents"))
    scan_df = spark.read.schema(docs.schema).parquet(storage.literal(path))
    duplicates = exact_duplicate_groups(spark, path).where("NOT kept")
    return _filter_by_locators(scan_df, duplicates, "anti")


def _get_parquet_path(docs: DataFrame) -> str | None:
    """Return the source path if `docs` is a plain scan of one Parquet file or folder, else None."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    files = set(docs.inputFiles())
    if not files:
        return None
    root = plan.relation().location().rootPaths().head().toString()
    root_df = docs.sparkSession.read.schema(docs.schema).parquet(storage.literal(root))
    return root if set(root_df.inputFiles()) == files else None
