"""Compare streaming jobs with batch results under out-of-order input and mid-batch crashes."""

import os
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stockwright.functions.quantities import sum_units_in, units_out
from stockwright.operators import cold_room, movements, open_orders, projection
from stockwright.policy import TODAY
from stockwright.session import create_small_dataframe
from stockwright.sources import layout, records, typed_load
from stockwright.sources.folder import ExportFolder
from stockwright.sources.layout import ITEM_ID_COL
from stockwright.sources.tables import AppendTable, KeyedTable
from stockwright.streaming import files, orders
from stockwright.streaming import movements as movement_jobs
from stockwright.streaming.copies import deduplicate_locally
from stockwright.streaming.job import read_parquet_stream, read_parquet_streams
from tests import awkward_data, builders
from tests.builders import day, make_holding, make_item
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_dataset,
    count_scanned_rows,
    settings,
    collect_tuples,
    write_export,
    write_table,
)

NUM_BATCHES = 3


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def crash_after_next_write(start_query, table_class, method_name: str) -> None:
    """Crash the query after it writes a batch but before Spark commits it to the checkpoint."""
    original_write = getattr(table_class, method_name)

    def write_and_crash(*args):
        original_write(*args)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table_class, method_name, write_and_crash)
        with pytest.raises(StreamingQueryException):
            start_query().awaitTermination()


def run_batches_with_crash(
    write_input_batch, start_query, crash_point: tuple[type, str]
) -> None:
    for batch_index in range(NUM_BATCHES):
        write_input_batch(batch_index)
        if batch_index == 1:
            crash_after_next_write(start_query, *crash_point)
        else:
            start_query().awaitTermination()


@pytest.fixture
def replay_tables(spark, awkward, awkward_rows, tmp_path):
    """Replay each table's rows round-robin so duplicates and join matches span batches."""

    def replay(tables, start_query, crash_point):
        def write_input_batch(batch_index):
            for table in tables:
                rows = awkward_rows[table.name][batch_index::NUM_BATCHES]
                write_table(
                    tmp_path / table.name / f"{batch_index}.parquet", table.name, rows
                )

        def start_on_streams():
            streams = {
                t.name: read_parquet_stream(spark, str(tmp_path / t.name), t)
                for t in tables
            }
            return start_query(awkward.replacing(**streams))

        run_batches_with_crash(write_input_batch, start_on_streams, crash_point)

    return replay


@pytest.fixture
def replay_files(spark, tmp_path):
    """Replay the job's three input files newest first, with backdated modification times."""

    def replay(job, crash_point):
        export_files = awkward_data.generate_export_files(seed=1)
        paths = sorted(
            (p for p in export_files if p.endswith(job.WATCHED.file_name)), reverse=True
        )
        input_dir = tmp_path / "inbox"

        def write_input_batch(batch_index):
            write_export(
                input_dir,
                {
                    paths[batch_index]: export_files[paths[batch_index]],
                    "notes.txt": ["ignored"],
                },
            )
            os.utime(input_dir / paths[batch_index], (0, 10**9 - batch_index * 10**7))

        run_batches_with_crash(
            write_input_batch,
            lambda: job.start(ExportFolder(spark, str(input_dir))),
            crash_point,
        )

    return replay


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def test_enriched_movements_matches_batch(spark, awkward, replay_tables, folder):
    job = movement_jobs.EnrichedMovements(spark, folder)
    replay_tables(
        [layout.STOCK_MOVEMENTS],
        lambda d: job.start(d.stock_movements, d),
        (AppendTable, "append"),
    )
    assert_same_rows(job.read(), movements.enrich_movements(awkward).distinct())


def test_stock_balances_matches_batch(spark, awkward, replay_tables, folder):
    job = movement_jobs.StockBalances(spark, folder)
    replay_tables(
        [layout.STOCK_MOVEMENTS],
        lambda d: job.start(d.stock_movements),
        (KeyedTable, "upsert"),
    )
    expected = {}
    sorted_df = movements.get_item_movements(awkward.stock_movements).orderBy(
        "occurred_at", movements.MOVEMENT_ID_COL
    )
    for item_id, occurred_at, quantity in collect_tuples(
        sorted_df.select(ITEM_ID_COL, "occurred_at", "quantity")
    ):
        _, count, balance, _, _ = expected.get(item_id, (item_id, 0, 0, None, None))
        expected[item_id] = (
            item_id,
            count + 1,
            balance + quantity,
            occurred_at,
            quantity,
        )
    assert_same_rows(job.read(), expected.values())


def test_daily_movements_matches_batch(spark, awkward, replay_tables, folder):
    job = movement_jobs.DailyMovements(spark, folder)
    replay_tables(
        [layout.STOCK_MOVEMENTS],
        lambda d: job.start(d.stock_movements),
        (KeyedTable, "upsert"),
    )
    daily_groups = movements.clean_movements(awkward.stock_movements).groupBy(*job.KEYS)
    assert_same_rows(
        job.read(), daily_groups.agg(F.count("*"), sum_units_in(), units_out())
    )


def test_open_demand_matches_batch(spark, awkward, replay_tables, folder):
    job = orders.OpenDemand(spark, folder)
    replay_tables(
        [layout.SALES_LINES, layout.SALES_ORDERS],
        lambda d: job.start(d.sales_order_lines, d.sales_orders),
        (AppendTable, "append"),
    )
    open_lines = open_orders.sales_unfilled(
        awkward.sales_order_lines, awkward.sales_orders, TODAY
    )
    assert_same_rows(job.read(), open_lines.select(*job.read().columns).distinct())


def test_shortage_watch_matches_batch(spark, awkward, replay_tables, folder):
    job = orders.ShortageWatch(spark, folder)
    replay_tables(
        [layout.SALES_LINES, layout.PURCHASE_LINES], job.start, (KeyedTable, "replace")
    )
    assert_same_rows(
        job.read(),
        projection.find_first_shortage(projection.compute_daily_balances(awkward)),
    )


def test_shortage_watch_adds_item_and_removes_it_when_resolved(spark, tmp_path, folder):
    rows = {
        **builders.make_open_sales((1, 1, 8, 5)),
        **builders.make_open_purchases((1, 1, 3, 4)),
    }
    holdings = [make_holding(1, 5), make_holding(2, -1)]
    data = make_dataset(
        spark, stock_items=[make_item(1), make_item(2)], stock_holdings=holdings, **rows
    )
    tables = (layout.SALES_LINES, layout.PURCHASE_LINES)
    for table in tables:
        (tmp_path / table.name).mkdir()
    streams = {
        t.name: read_parquet_stream(spark, str(tmp_path / t.name), t) for t in tables
    }
    job = orders.ShortageWatch(spark, folder)

    def ingest_and_get_shortages(table):
        write_table(tmp_path / table.name / "new.parquet", table.name, rows[table.name])
        job.start(data.replacing(**streams)).awaitTermination()
        return dict(collect_tuples(job.read().select(ITEM_ID_COL, "first_short_date")))

    assert ingest_and_get_shortages(layout.SALES_LINES) == {1: day(5), 2: day(0)}
    assert ingest_and_get_shortages(layout.PURCHASE_LINES) == {2: day(0)}


def test_movement_ingest_matches_batch(spark, awkward, replay_files, folder):
    job = files.MovementIngest(spark, folder)
    replay_files(job, (AppendTable, "append"))
    validated_df = typed_load.validate_records(
        records.filter_table_lines(awkward.export_lines, job.WATCHED)
    )
    accepted_df = records.to_table_rows(validated_df.where("accepted"), job.WATCHED)
    assert_same_rows(job.read(), typed_load.cast_columns(accepted_df, job.WATCHED))
    assert_same_rows(job.rejects.read(), typed_load.rejects(validated_df))


def test_holdings_upsert_matches_batch(spark, awkward, replay_files, folder):
    job = files.HoldingsUpsert(spark, folder)
    job.table.initialise(awkward.stock_holdings)
    replay_files(job, (KeyedTable, "upsert"))
    updates_df = records.build_current_snapshot(awkward.export_lines, job.WATCHED)
    expected_df = awkward.stock_holdings.join(
        updates_df, ITEM_ID_COL, "anti"
    ).unionByName(updates_df)
    assert_same_rows(
        job.read().select(*job.WATCHED.columns), job.WATCHED.read(expected_df)
    )
    rejected_df = records.split_valid_and_rejected(awkward.export_lines, job.WATCHED)[1]
    assert_same_rows(job.unsound_lines.read(), rejected_df)


def test_cold_room_monitor_matches_batch(spark, awkward, replay_files, folder):
    job = files.ColdRoomMonitor(spark, folder)
    replay_files(job, (AppendTable, "append"))
    readings = cold_room.readings(
        records.get_valid_records(awkward.export_lines, job.WATCHED)
    )
    assert_same_rows(job.read(), cold_room.sliding_windows(readings))


def test_late_reading_recomputes_only_affected_windows(spark):
    midnight = datetime(1969, 12, 31)

    def make_readings(*minute_offsets: float):
        timestamps = (
            midnight.replace(tzinfo=UTC) + timedelta(minutes=m) for m in minute_offsets
        )
        rows = [(1, timestamp, Decimal("5.01")) for timestamp in timestamps]
        schema = "sensor_number int, recorded_at timestamp, temperature decimal(18,2)"
        return create_small_dataframe(spark, rows, schema)

    stored_readings = make_readings(-10.01, -10, 4.99, 4.99, 14.99, 15, 600)
    windows = cold_room.windows_touched_by(make_readings(4.99), stored_readings)
    assert_same_rows(
        windows.select("window_start", "reading_count", "alarm"),
        [
            (midnight + timedelta(minutes=m), n, True)
            for m, n in {-10: 2, -5: 1, 0: 2}.items()
        ],
    )


def test_deduplicate_locally_keeps_one_row_per_key_per_partition(spark):
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 2**62 + 1).otherwise(F.col("id")).alias("key")
    )
    df = spark.range(30_000, numPartitions=3).select(
        skewed_key, F.lit(None).cast("string").alias("x")
    )
    deduplicated_df = deduplicate_locally(df, "key")
    assert deduplicated_df.count() == 20_000 + 3
    assert df.subtract(deduplicated_df).isEmpty()


def test_restart_discovers_files_in_hidden_directories(spark, tmp_path, folder):
    job = files.HoldingsUpsert(spark, folder)
    input_dir = tmp_path / "inbox"
    for item_id, subdir in enumerate(["a", "_resent"]):
        new_files = {f"{subdir}/{job.WATCHED.file_name}": ["StockItemID", str(item_id)]}
        job.start(
            ExportFolder(spark, write_export(input_dir, new_files))
        ).awaitTermination()
    assert_same_rows(job.read().select(ITEM_ID_COL), [(0,), (1,)])


def test_small_batch_updates_state_only_for_its_keys(spark, tmp_path):
    rows = builders.make_open_sales(*((n, n, 1, 5) for n in range(300)))
    data = make_dataset(spark, stock_items=[make_item(n) for n in range(300)], **rows)
    stream_data = read_parquet_streams(spark, str(tmp_path))
    demand_job = orders.OpenDemand(spark, str(tmp_path / "demand"))
    shortage_job = orders.ShortageWatch(spark, str(tmp_path / "watch"))
    for name in ("sales_orders", "purchase_order_lines"):
        write_table(tmp_path / name / "all.parquet", name, rows.get(name, []))

    name = "sales_order_lines"
    for lines in (rows[name][1:], rows[name][:1]):
        write_table(tmp_path / name / f"{len(lines)}.parquet", name, lines)
        streams = {
            table: stream_data.table(table) for table in (name, "purchase_order_lines")
        }
        queries = [
            demand_job.start(stream_data.table(name), stream_data.sales_orders),
            shortage_job.start(data.replacing(**streams)),
        ]
        for query in queries:
            query.awaitTermination()
    for query in queries:
        assert {
            state["numRowsUpdated"] for state in query.lastProgress["stateOperators"]
        } == {1}
    assert demand_job.read().count() == shortage_job.read().count() == 300


def test_readings_months_apart_do_not_scan_intervening_days(
    spark, tmp_path, folder, monkeypatch
):
    job = files.ColdRoomMonitor(spark, folder)
    scan_counts = []
    original_windows_touched_by = cold_room.windows_touched_by

    def spy_windows_touched_by(new_readings, stored_readings):
        scan_counts.append(count_scanned_rows(stored_readings))
        return original_windows_touched_by(new_readings, stored_readings)

    monkeypatch.setattr(cold_room, "windows_touched_by", spy_windows_touched_by)
    header = "ColdRoomTemperatureID;ColdRoomSensorNumber;RecordedWhen;Temperature"
    for subdir, day_offsets in (("a", range(-60, 0, 3)), ("b", (-90, 0))):
        lines = [header, *(f"1;1;{day(n)} 12:00:00;4" for n in day_offsets)]
        input_dir = write_export(
            tmp_path / "inbox", {f"{subdir}/{job.WATCHED.file_name}": lines}
        )
        job.start(ExportFolder(spark, input_dir)).awaitTermination()
    assert scan_counts == [20, 2]
