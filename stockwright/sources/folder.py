"""Read an export folder: a directory tree of `;`-delimited UTF-8 files, each with a header row."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.evaluation import evaluate_once
from stockwright.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    join_summary,
)
from stockwright.operators.scan import sort_and_number
from stockwright.session import (
    checkpoint,
    create_small_dataframe,
    make_work_folder_path,
)
from stockwright.sources import records, storage
from stockwright.sources.catalog import quote_identifier
from stockwright.sources.layout import CSV_SUFFIX, Table

# Coalesce small input files to about this many bytes per task to avoid writing tiny output files.
MIN_TASK_BYTES = 2 << 20


@dataclass(frozen=True)
class ExportFile:
    """Metadata for one export file: relative path, size in bytes and header column names."""

    path: str
    size: int
    header: tuple[str, ...]


class ExportFolder:
    """Reader for all `.csv` files found recursively under `root`, identified by relative path.

    Large files are split into blocks and read in parallel.

    Spark ignores names that start with `_` or `.`. To avoid losing data, hidden folders are searched
    as well, and hidden files are read from a copy in the shared folder. Set `skip_hidden` to
    exclude both.
    """

    def __init__(self, spark: SparkSession, root: str, skip_hidden: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.skip_hidden = skip_hidden
        self._copies = make_work_folder_path(spark, "hidden_files")

    def listing(self) -> dict[str, int]:
        """Return file sizes keyed by path, sorted by depth and then by path in code point order."""
        sizes = dict(storage.walk(self.spark, self.root, self.skip_hidden))
        paths = (
            p
            for p, size in sizes.items()
            if size is not None and p.endswith(CSV_SUFFIX)
        )
        return {path: sizes[path] for path in sorted(paths, key=_depth_sort_key)}

    def paths(self) -> list[str]:
        """Return all file paths in `listing` order."""
        return list(self.listing())

    def files(self) -> DataFrame:
        """Return one `file_path` row per file, without opening any files."""
        return create_small_dataframe(
            self.spark, zip(self.listing()), "file_path string"
        )

    def inventory(self) -> DataFrame:
        """Return the files numbered by depth and path, with their table name and its file count."""
        depth = F.regexp_count("file_path", F.lit("/")).alias("depth")
        files_df = sort_and_number(
            self.files().select("file_path", records.table_name(), depth),
            "depth",
            "file_path",
        )
        files_per_table_df = files_df.groupBy("table_name").agg(
            F.count("*").alias("files_with_name")
        )
        file_count = files_df.select(F.count("*")).scalar().alias("file_count")
        return join_summary(files_df, files_per_table_df, "table_name").select(
            "file_path",
            "table_name",
            "depth",
            "files_with_name",
            file_count,
            "position",
        )

    def describe(self, file_sizes: Mapping[str, int] | None = None) -> list[ExportFile]:
        """Return metadata and headers for a subset of `listing` (default: all), skipping empty files."""
        file_sizes = self.listing() if file_sizes is None else file_sizes
        paths = sorted(
            (path for path, size in file_sizes.items() if size), key=_depth_sort_key
        )
        first_lines = dict(
            zip(
                paths,
                storage.read_first_lines(self.spark, self.root, paths),
                strict=True,
            )
        )
        # Data rows start with an id, so a leading digit means the header is missing.
        if headerless_paths := [
            path for path in paths if re.match('[" ]*([0-9]|$)', first_lines[path])
        ]:
            raise ValueError(
                f"these files do not begin with a header: {headerless_paths}"
            )
        return [
            ExportFile(path, file_sizes[path], records.parse_header(first_lines[path]))
            for path in paths
        ]

    def read(
        self, files: Sequence[ExportFile], columns_by_header: Mapping[str, str]
    ) -> DataFrame:
        """Read the files' records as string columns named by `columns_by_header`, plus `file_path`.

        All files are read in one scan. Short records are padded with nulls and extra fields are
        dropped. Lines are split with `records.split_line` because Spark's CSV reader would drop a
        record that contains only a tab.
        """
        max_partitions = sum(file.size for file in files) // MIN_TASK_BYTES + 1
        is_record, record_columns = self._record_columns
        lines_df = self.scan(file.path for file in files).coalesce(max_partitions)
        records_df = lines_df.where(is_record).select(*record_columns)

        if len({file.header for file in files}) == 1:
            field_indexes = {
                name: files[0].header.index(name) for name in columns_by_header
            }
        else:
            field_indexes = {
                name: f"places[{index}]" for index, name in enumerate(columns_by_header)
            }
            layouts = [
                (
                    file.path,
                    [
                        file.header.index(n) if n in file.header else None
                        for n in columns_by_header
                    ],
                )
                for file in files
            ]
            layouts_df = create_small_dataframe(
                self.spark, layouts, "file_path string, places array<int>"
            )
            can_broadcast = (
                sum(len(file.path) + 4 * len(columns_by_header) for file in files)
                <= MAX_BROADCAST_BYTES
            )
            records_df = records_df.join(
                F.broadcast(layouts_df) if can_broadcast else layouts_df, "file_path"
            )
        select_exprs = (
            f"{records.decode_field_sql(f'get(fields, {field_indexes[name]})')} AS {quote_identifier(column)}"
            for name, column in columns_by_header.items()
        )
        return records_df.selectExpr(*select_exprs, "file_path")

    def scan(self, paths: Iterable[str]) -> DataFrame:
        """Read each line as `line_text`, with its file's `uri` and the start offset of its `block`."""
        full_paths = {path: f"{self.root}/{path}" for path in paths}
        if hidden_paths := list(filter(storage.is_hidden, full_paths)):
            copied_paths = storage.copy_files(
                self.spark, self.root, hidden_paths, self._copies
            )
            full_paths.update(zip(hidden_paths, copied_paths, strict=True))
        return _with_file_metadata(
            self.spark.read.text(list(map(storage.literal, full_paths.values())))
        )

    def lines(self) -> DataFrame:
        """Return all lines of all files as `file_path`, `line_no` and `line_text`."""
        return self.number_lines(self.scan(self.listing()))

    def watch(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream the lines of the table's files. Pass each micro-batch to `number_lines`."""
        entries = [] if self.skip_hidden else storage.walk(self.spark, self.root)
        hidden_folders = [
            path for path, size in entries if size is None and storage.is_hidden(path)
        ]
        stream_df = self.spark.readStream.options(
            **build_file_stream_options(files_per_batch)
        ).text(
            storage.build_subfolder_glob(self.root, hidden_folders),
            recursiveFileLookup=True,
            pathGlobFilter=storage.literal(table.file_name),
        )
        return _with_file_metadata(stream_df)

    def number_lines(self, scanned_df: DataFrame) -> DataFrame:
        """Add the file path and line number to freshly scanned lines, without shuffling them."""
        indexed_df = checkpoint(
            scanned_df.withColumn("row", F.monotonically_increasing_id())
        )
        return self.place_lines(indexed_df, indexed_df).select(
            "file_path", "line_no", "line_text"
        )

    def place_lines(self, subset_df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
        """Add `file_path` and `line_no` to a subset of `all_lines_df`.

        `all_lines_df` must be a complete, materialized scan with a monotonically increasing `row`.
        Lines are numbered within each file block, then offset by the line count of earlier blocks.
        """
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("uri").orderBy("block")
        )
        offset = (cumulative_lines - F.col("last_row")).alias("shift")
        block_offsets_df = (
            all_lines_df.groupBy("uri", "block")
            .agg(F.count("*").alias("lines"), F.max("row").alias("last_row"))
            .select("uri", "block", self.relative_path("uri"), offset)
        )
        joined_df = subset_df.join(
            broadcast_if_small(block_offsets_df), ["uri", "block"]
        )
        return joined_df.withColumn("line_no", F.col("row") + F.col("shift"))

    def relative_path(self, uri_column: str) -> Column:
        """Derive the relative `file_path` from a scanned URI, which may be a hidden file's copy."""
        root, copies_root = (
            unquote(urlsplit(storage.uri(self.spark, folder)).path).rstrip("/")
            for folder in (self.root, self._copies)
        )
        encoded_path = F.regexp_replace(uri_column, "^[^:/]+:(//[^/]*)?", "")
        # `url_decode` treats `+` as a space (form encoding), but in a path it is a literal plus.
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        strip_pattern = f"^{re.escape(copies_root)}/[^/]+/|^{re.escape(root)}/|/{storage.COPY_NAME}$"
        return F.regexp_replace(path, strip_pattern, "").alias("file_path")

    @cached_property
    def _record_columns(self) -> tuple[Column, list[Column]]:
        """The record filter and the path and fields expressions, shared by all tables."""
        is_header = _is_first_line(F.expr("if(block = 0, xxhash64(uri), 0)"))
        fields = evaluate_once(records.split_line(F.col("line_text"))).alias("fields")
        return ~is_header & records.is_non_blank(), [self.relative_path("uri"), fields]


def build_file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Build options for a file stream that processes every file regardless of its age."""
    rate_limit = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}


def _is_first_line(file_marker: Column) -> Column:
    """Flag each file's first line. `file_marker` is the URI hash in a file's first block, else 0."""

    @F.arrow_udf("boolean")
    def flag_first_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_marker = 0
        for batch in batches:
            markers = np.append(previous_marker, batch.to_numpy())
            yield pa.array((markers[1:] != markers[:-1]) & (markers[1:] != 0))
            previous_marker = markers[-1]

    return flag_first_lines.asNondeterministic()(file_marker)


def _depth_sort_key(path: str) -> tuple[int, str]:
    return path.count("/"), path


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )
