"""Spark session setup, shared storage paths, and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Without this, Spark caches a table's first file listing and views miss newly added files.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # Checkpoints are written with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # These three reduce query planning and compilation time, which dominates lookup latency.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "stockwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that the user has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' `PYTHONPATH` so they can import it without installation."""
    environment = spark.sparkContext.environment
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    paths = dict.fromkeys([*existing_paths, str(Path(__file__).resolve().parents[1])])
    environment["PYTHONPATH"] = os.pathsep.join(paths)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockwright-"))
    return spark.sparkContext.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Generate a folder, schema or view name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def make_work_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique working folder path under the shared folder."""
    return f"{get_shared_folder(spark)}/stockwright/{make_unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder and return it with its lineage truncated."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def checkpoint_and_measure(df: DataFrame, aggregate: Column) -> tuple[DataFrame, int]:
    """Checkpoint `df` and compute an integer aggregate (0 if null) in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, aggregate.alias("value")))
    return checkpointed_df, observation.get["value"] or 0


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count its rows in the same pass."""
    return checkpoint_and_measure(df, F.count(F.lit(1)))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or file metadata whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
