"""File system operations that Spark's readers and writers do not provide.

They work on any storage that the session can read. File contents are processed on the executors
through Arrow; if Arrow cannot access the storage, the driver handles them through Hadoop instead.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from stockwright.session import create_small_dataframe

LISTING_THREADS = 16
COPY_NAME = "copy"

# Matches names that Spark's file sources treat as hidden or in progress.
_HIDDEN_NAME_PATTERN = re.compile(
    r"(?!_metadata|_common_metadata)(\.|_[^=]*$|.*\._COPYING_$)"
)
# Matches the string representation of a Hadoop `FileStatus`.
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*?); isDirectory=(?:true|false; length=(\d+))", re.DOTALL
)

# Folders created by `write_managed_folder` in this process, by URI. No others are ever deleted.
_managed_folders: dict[str, str] = {}


class FileEntry(NamedTuple):
    """A file or folder in a listing. `size` is in bytes, or None for a folder."""

    path: str
    size: int | None


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def build_subfolder_glob(folder: str, subfolders: Sequence[str]) -> str:
    """Build one glob for a folder and the given subfolders, since a stream takes a single path."""
    # Escape twice because brace expansion consumes one level of escaping.
    suffixes = "".join(f",/{literal(literal(subfolder))}" for subfolder in subfolders)
    return literal(folder) + (f"{{{suffixes}}}" if suffixes else "")


def uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _parse_file_statuses(spark: SparkSession, statuses) -> list[FileEntry]:
    """Parse a Java `FileStatus` array, fetched as one string to avoid Py4J calls for each entry."""
    matches = _FILE_STATUS_PATTERN.findall(
        spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(statuses)
    )
    if len(matches) != len(statuses or ()):
        raise RuntimeError("the file system's listing could not be read")
    return [FileEntry(path, int(size) if size else None) for path, size in matches]


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a pattern; empty if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{literal(folder)}/{pattern}"
    )
    return [
        entry.path
        for entry in _parse_file_statuses(spark, file_system.globStatus(hadoop_path))
    ]


def is_hidden(path: str) -> bool:
    """Check whether Spark's file listing skips a file or folder because of its base name."""
    return _HIDDEN_NAME_PATTERN.match(path.rpartition("/")[2]) is not None


def walk(
    spark: SparkSession, folder: str, skip_hidden: bool = False
) -> list[FileEntry]:
    """List a folder recursively with relative paths, using a few parallel calls per level."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    root = file_system.makeQualified(hadoop_path).toString()
    separator = spark._jvm.java.util.regex.Pattern.compile("\0")
    to_paths = spark._jvm.org.apache.hadoop.util.StringUtils.stringToPath

    def list_children(folders: list[str]) -> list[FileEntry]:
        paths = to_paths(separator.split("\0".join(folders)))
        return _parse_file_statuses(spark, file_system.listStatus(paths))

    all_entries, frontier = [], [root]
    with ThreadPoolExecutor(LISTING_THREADS) as pool:
        while frontier:
            chunks = filter(
                None, (frontier[i::LISTING_THREADS] for i in range(LISTING_THREADS))
            )
            children = chain.from_iterable(pool.map(list_children, chunks))
            entries = [
                entry
                for entry in children
                if not (skip_hidden and is_hidden(entry.path))
            ]
            all_entries += entries
            frontier = [entry.path for entry in entries if entry.size is None]
    return [
        FileEntry(path[len(root) :].lstrip("/"), size) for path, size in all_entries
    ]


def _in_arrow(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str] | None:
    try:
        return fs.FileSystem.from_uri(uri(spark, folder))
    except (pa.ArrowException, OSError):
        return None


def _map_on_executors(
    spark: SparkSession, job: Callable[[str], str], paths: Sequence[str]
) -> list[str]:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = map(job, batch["path"].to_pylist())
            yield batch.append_column("result", pa.array(results, pa.string()))

    paths_df = create_small_dataframe(spark, zip(paths), "path string")
    results = (
        dict(
            paths_df.mapInArrow(process_batches, "path string, result string").collect()
        )
        if paths
        else {}
    )
    return [results[path] for path in paths]


def _map_in_threads(job: Callable[[str], str], paths: Sequence[str]) -> list[str]:
    with ThreadPoolExecutor(LISTING_THREADS) as pool:
        return list(pool.map(job, paths))


def read_first_lines(
    spark: SparkSession, folder: str, paths: Sequence[str]
) -> list[str]:
    """Read only the first line of each given file under a folder, stripping any byte order mark."""
    source = _in_arrow(spark, folder)

    def read_with_arrow(path: str) -> str:
        stream = source[0].open_input_stream(f"{source[1]}/{path}", compression=None)
        with io.TextIOWrapper(stream, "utf-8-sig", "replace") as reader:
            return reader.readline().rstrip("\n")

    def read_with_hadoop(path: str) -> str:
        file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{path}")
        java_io = spark._jvm.java.io
        reader = java_io.BufferedReader(
            java_io.InputStreamReader(file_system.open(hadoop_path), "UTF-8")
        )
        try:
            return (reader.readLine() or "").removeprefix("\ufeff")
        finally:
            reader.close()

    return (
        _map_on_executors(spark, read_with_arrow, paths)
        if source
        else _map_in_threads(read_with_hadoop, paths)
    )


def copy_files(
    spark: SparkSession, folder: str, paths: Sequence[str], into: str
) -> list[str]:
    """Copy files under a folder to `<into>/<random>/<path>/COPY_NAME` and return the new paths.

    Each attempt uses its own random prefix, so an abandoned attempt cannot corrupt another copy.
    """
    source = _in_arrow(spark, folder)
    target = _in_arrow(spark, into)
    file_name = COPY_NAME

    def copy_with_arrow(path: str) -> str:
        subfolder = f"{uuid.uuid4().hex}/{path}"
        target[0].create_dir(f"{target[1]}/{subfolder}")
        fs.copy_files(
            f"{source[1]}/{path}",
            f"{target[1]}/{subfolder}/{file_name}",
            source[0],
            target[0],
        )
        return f"{into}/{subfolder}/{file_name}"

    def copy_with_hadoop(path: str) -> str:
        target_path = f"{into}/{uuid.uuid4().hex}/{path}/{file_name}"
        copy_args = *_resolve_hadoop_path(
            spark, f"{folder}/{path}"
        ), *_resolve_hadoop_path(spark, target_path)
        spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *copy_args, False, copy_args[0].getConf()
        )
        return target_path

    if source and target:
        return _map_on_executors(spark, copy_with_arrow, paths)
    return _map_in_threads(copy_with_hadoop, paths)


def write_managed_folder(
    rows: DataFrame, parent: str, prefix: str, *partition_by: str
) -> str:
    """Write the rows as Parquet to a new folder under `parent` and return its path.

    The folder is registered so that `delete_managed_folder` can delete it.
    """
    folder = f"{parent}/{prefix}_{uuid.uuid4().hex}"
    rows.write.parquet(folder, partitionBy=list(partition_by) or None)
    _managed_folders[uri(rows.sparkSession, folder)] = folder
    return folder


def delete_managed_folder(spark: SparkSession, folder: str) -> bool:
    """Delete the folder if this process created it with `write_managed_folder`.

    Return whether it was deleted.
    """
    managed_folder = _managed_folders.pop(uri(spark, folder), None)
    if managed_folder:
        file_system, hadoop_path = _resolve_hadoop_path(spark, managed_folder)
        file_system.delete(hadoop_path, True)
    return managed_folder is not None
