"""Streaming jobs that watch an export folder. Columns are resolved from each file's header."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockwright.functions.quantities import total
from stockwright.operators import cold_room
from stockwright.operators.joins import filter_by_keys, union_all
from stockwright.operators.movements import MOVEMENT_ID_COL, OCCURRED_WHEN_COL
from stockwright.session import checkpoint
from stockwright.sources import layout, records, typed_load
from stockwright.sources.dataset import LINES_SCHEMA
from stockwright.sources.folder import ExportFolder
from stockwright.sources.layout import ITEM_ID_COL, Table
from stockwright.sources.tables import AppendTable, KeyedTable, StreamTable
from stockwright.streaming.job import StreamJob

SOURCE_POSITION_SCHEMA = "file_path string, line_no bigint"


class FileJob(StreamJob):
    """Base class for jobs that ingest one table's files, at any folder depth and in any order."""

    WATCHED: Table

    def start(
        self, source: ExportFolder, files_per_batch: int | None = None
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store(source.number_lines(batch_df), batch_id)

        return self._start(source.watch(self.WATCHED, files_per_batch), write_batch)

    @abstractmethod
    def _store(self, lines: DataFrame, batch_id: int) -> None:
        """Process the lines of one micro-batch and write the results."""


class MovementIngest(FileJob):
    """Appends valid movement records to a typed table and quarantines the rejected ones."""

    WATCHED = layout.STOCK_MOVEMENTS

    @property
    def table(self) -> StreamTable:
        schema = f"{self.WATCHED.typed_schema}, {SOURCE_POSITION_SCHEMA}"
        return StreamTable(self.spark, f"{self.folder}/movements", schema)

    @property
    def rejects(self) -> StreamTable:
        return StreamTable(
            self.spark, f"{self.folder}/rejects", typed_load.REJECTS_SCHEMA
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def report(self) -> DataFrame:
        """Return per-file loaded and rejected counts, and the net quantity and latest time loaded."""
        return (
            union_all([self.table.read(), self.rejects.read()])
            .groupBy("file_path")
            .agg(
                F.count(MOVEMENT_ID_COL).alias("loaded_count"),
                F.count("reason").alias("rejected_count"),
                total("quantity").alias("net_quantity"),
                F.max(OCCURRED_WHEN_COL).alias("latest_time"),
            )
        )

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        validated_df = typed_load.validate_records(lines)
        accepted_df = records.to_table_rows(
            validated_df.where("accepted"), self.WATCHED
        )
        self.table.append(typed_load.cast_columns(accepted_df, self.WATCHED), batch_id)
        self.rejects.append(typed_load.rejects(validated_df), batch_id)


class HoldingsUpsert(FileJob):
    """Upserts holdings, tracking source positions so older records never overwrite newer ones."""

    WATCHED = layout.STOCK_HOLDINGS

    @property
    def table(self) -> KeyedTable:
        """The holdings table. Call `initialise` with existing holdings before the first start."""
        schema = f"{self.WATCHED.schema}, {SOURCE_POSITION_SCHEMA}"
        return KeyedTable(self.spark, f"{self.folder}/holdings", schema, [ITEM_ID_COL])

    @property
    def unsound_lines(self) -> StreamTable:
        return StreamTable(self.spark, f"{self.folder}/unsound_lines", LINES_SCHEMA)

    def read(self) -> DataFrame:
        return self.WATCHED.read(self.table.read()).withColumnRenamed(
            "file_path", "source_file"
        )

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = records.split_valid_and_rejected(lines, self.WATCHED)
        position = F.struct(*records.EXPORT_ORDER)
        updates_df = checkpoint(records.get_latest_records(valid_df, self.WATCHED))
        applied_df = filter_by_keys(
            self.table.read().where("line_no IS NOT NULL"),
            updates_df.select(ITEM_ID_COL),
        )
        newer_df = updates_df.join(
            applied_df.select(ITEM_ID_COL, position.alias("applied")),
            ITEM_ID_COL,
            "left",
        ).where(F.isnull("applied") | (position > F.col("applied")))
        self.unsound_lines.append(rejected_df, batch_id)
        self.table.upsert(newer_df.drop("applied"), batch_id)


class ColdRoomMonitor(FileJob):
    """Maintains sliding-window temperature aggregates per sensor.

    Windows affected by a batch are recomputed from the stored readings, so results stay exact with
    late or duplicate readings and no streaming state grows with the number of readings.
    Readings are partitioned by day, and each batch reads only the affected partitions.
    """

    WATCHED = layout.COLD_ROOM_READINGS
    KEYS = (cold_room.SENSOR, "window_start")

    @property
    def readings(self) -> AppendTable:
        schema = "sensor_number int, recorded_at timestamp, temperature decimal(18,2)"
        return AppendTable(self.spark, f"{self.folder}/readings", schema)

    @property
    def table(self) -> KeyedTable:
        schema = (
            "sensor_number int, window_start timestamp, reading_count bigint, "
            "mean_temperature double, max_temperature decimal(18,2), alarm boolean"
        )
        return KeyedTable(self.spark, f"{self.folder}/windows", schema, self.KEYS)

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        def get_epoch_day(offset: timedelta) -> Column:
            return F.floor(
                (F.unix_seconds("recorded_at") + offset.total_seconds()) / 86_400
            )

        incoming_readings = cold_room.readings(
            records.get_valid_records(lines, self.WATCHED)
        )
        self.readings.append(incoming_readings, batch_id, get_epoch_day(timedelta()))
        new_readings = self.readings.read(batch_id)
        margin = cold_room.WINDOW_LENGTH
        days = (
            new_readings.select(
                F.explode(F.array(get_epoch_day(-margin), get_epoch_day(margin)))
            )
            .distinct()
            .collect()
        )
        if days:
            stored_readings = self.readings.read_parts([row[0] for row in days])
            self.table.upsert(
                cold_room.windows_touched_by(new_readings, stored_readings), batch_id
            )
