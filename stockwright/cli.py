"""Command-line interface for loading exports and running reports and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.plans.index import discover_plans
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.publish.importer import import_folder, update_table
from stockwright.session import build_session, create_small_dataframe
from stockwright.sources import raw_load, typed_load
from stockwright.sources.catalog import Schema, quote_identifier
from stockwright.sources.dataset import Dataset
from stockwright.sources.folder import ExportFolder
from stockwright.sources.prepare import prepare_tables
from stockwright.sources.resumable_load import ResumableLoad
from stockwright.streaming import files, movements, orders
from stockwright.streaming.job import read_parquet_streams

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

INGEST_JOBS = {
    "movements": files.MovementIngest,
    "holdings": files.HoldingsUpsert,
    "cold-room": files.ColdRoomMonitor,
}

# Parquet streaming jobs: name -> (job class, function that builds the `start` arguments from the
# streams, static tables and policy).
STREAMS = {
    "enriched": (
        movements.EnrichedMovements,
        lambda streams, tables, _: (streams.stock_movements, tables),
    ),
    "balances": (
        movements.StockBalances,
        lambda streams, *_: (streams.stock_movements,),
    ),
    "daily-totals": (
        movements.DailyMovements,
        lambda streams, *_: (streams.stock_movements,),
    ),
    "open-demand": (
        orders.OpenDemand,
        lambda streams, _, policy: (
            streams.sales_order_lines,
            streams.sales_orders,
            policy.today,
        ),
    ),
    "shortages": (
        orders.ShortageWatch,
        lambda streams, tables, policy: (_replace_order_lines(streams, tables), policy),
    ),
}

# Report-specific parameters, mapped to their argparse type converters.
REPORT_PARAM_TYPES = {
    "fragment": str,
    "pattern": str,
    "item_id": int,
    "count": int,
    "year": int,
    "cutoff": date.fromisoformat,
    "first_week": date.fromisoformat,
    "folder": str,
    "schema_name": str,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show its result or write it as Parquet."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, plan in discover_plans().items():
            print(f"{name:28} {_get_doc_summary(plan)}")
        return
    if options.command == "report" and (unused_flags := _get_unused_flags(options)):
        parser.error(f"{options.name} does not take {', '.join(unused_flags)}")
    if options.command == "watch" and options.data_dir and options.job != "holdings":
        parser.error("only the holdings start from a table")

    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = options.run(build_session(), options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=60)


def _run_import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load an export into raw string tables and publish the stock views and functions over them."""
    _warn_if_no_metastore(spark)
    source = _build_export_source(spark, options)
    policy = _build_policy(options)
    return import_folder(
        spark, source, options.schema, options.location, policy, options.legacy
    )


def _run_edit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update rows of an imported table by id and return the updated rows."""
    _warn_if_no_metastore(spark)
    schema = Schema(spark, options.schema)
    key_col = schema.table(options.table).columns[0]
    assignments = dict(options.set)
    updates_ddl = ", ".join(
        f"{quote_identifier(name)} string" for name in (key_col, *assignments)
    )
    updates_df = create_small_dataframe(
        spark, [(row_id, *assignments.values()) for row_id in options.ids], updates_ddl
    )
    return update_table(schema, options.table, updates_df).join(
        updates_df, key_col, "semi"
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load an export into one table per file name."""
    _warn_if_no_metastore(spark)
    source = _build_export_source(spark, options)
    schema = Schema(spark, options.schema, options.location)
    if options.mode == "typed":
        return typed_load.describe_load(schema, typed_load.load_typed(source, schema))
    if options.mode == "snapshots":
        tables = raw_load.load_folder(source, schema, snapshots=True)
        return raw_load.describe_snapshots(schema, tables)
    return raw_load.profile_columns(schema, raw_load.load_folder(source, schema))


def _run_resume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Resume loading an export, skipping files completed by earlier runs."""
    loader = ResumableLoad(_build_export_source(spark, options), options.target)
    loader.run()
    return loader.report()


def _run_prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Convert a full export into the Parquet tables that the reports read."""
    source = _build_export_source(spark, options)
    prepare_tables(source, options.data_dir)
    return source.inventory()


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a report on a directory of Parquet tables."""
    plan = discover_plans()[options.name]
    policy = _build_policy(options)
    params = {"policy": policy, "today": policy.today, "last_day": policy.today}
    params.update(
        (name, getattr(options, name)) for name in _get_provided_params(options)
    )
    accepted_params = inspect.signature(plan).parameters
    return plan(
        spark,
        options.data_dir,
        **{k: v for k, v in params.items() if k in accepted_params},
    )


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest a table's files as they arrive, resuming from the last checkpoint."""
    job = INGEST_JOBS[options.job](spark, options.target, options.interval)
    if options.data_dir:
        job.table.initialise(
            Dataset.from_parquet(spark, options.data_dir).stock_holdings
        )
    job.start(_build_export_source(spark, options)).awaitTermination()
    return job.read()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on incoming Parquet files, resuming from the last checkpoint."""
    job_class, build_inputs = STREAMS[options.job]
    job = job_class(spark, options.target, options.interval)
    streams = read_parquet_streams(spark, options.inbox)
    tables = Dataset.from_parquet(spark, options.data_dir)
    job.start(*build_inputs(streams, tables, _build_policy(options))).awaitTermination()
    return job.read()


def _replace_order_lines(streams: Dataset, tables: Dataset) -> Dataset:
    return tables.replacing(
        sales_order_lines=streams.sales_order_lines,
        purchase_order_lines=streams.purchase_order_lines,
    )


def _warn_if_no_metastore(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "this session has no metastore: the files will stay, but not their table names"
        )


def _build_export_source(
    spark: SparkSession, options: argparse.Namespace
) -> ExportFolder:
    return ExportFolder(spark, options.export, options.skip_hidden)


def _build_policy(options: argparse.Namespace) -> Policy:
    excluded_orders = tuple(options.excluded_orders)
    return Policy(options.today, options.low_stock, excluded_orders, options.in_units)


def _get_provided_params(options: argparse.Namespace) -> list[str]:
    return [name for name in REPORT_PARAM_TYPES if getattr(options, name) is not None]


def _get_unused_flags(options: argparse.Namespace) -> list[str]:
    accepted_params = inspect.signature(discover_plans()[options.name]).parameters
    return [
        _format_flag(name)
        for name in _get_provided_params(options)
        if name not in accepted_params
    ]


def _parse_assignment(text: str) -> tuple[str, str | None]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not COLUMN=VALUE")
    return name, value or None


def _format_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder to store the whole result in, as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    export_parser = argparse.ArgumentParser(add_help=False)
    export_parser.add_argument(
        "export", help="the folder that holds the .csv files, at any depth"
    )
    export_parser.add_argument(
        "--skip-hidden",
        action="store_true",
        help="leave out names that begin with _ or .",
    )

    schema_parser = argparse.ArgumentParser(add_help=False)
    schema_parser.add_argument(
        "schema", help="the catalog schema to store the tables in"
    )
    schema_parser.add_argument(
        "--location", help="where a schema that is new keeps its files"
    )

    policy_parser = argparse.ArgumentParser(add_help=False)
    policy_parser.add_argument(
        "--today", type=date.fromisoformat, default=DEFAULT_POLICY.today
    )
    policy_parser.add_argument(
        "--low-stock", type=int, default=DEFAULT_POLICY.low_stock
    )
    policy_parser.add_argument(
        "--excluded-orders", type=int, nargs="*", default=DEFAULT_POLICY.excluded_orders
    )
    policy_parser.add_argument(
        "--in-units", action="store_true", help="count purchases in units"
    )

    parser = argparse.ArgumentParser(prog="stockwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name all reports.")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[*parents, output_parser], help=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "import", _run_import, export_parser, schema_parser, policy_parser
    ).add_argument(
        "--legacy",
        metavar="SCHEMA",
        help="a second schema for the objects' legacy names",
    )
    edit_parser = add_command("edit", _run_edit)
    edit_parser.add_argument("schema", help="the schema that was imported into")
    edit_parser.add_argument("table", help="such as warehouse_stockitems")
    edit_parser.add_argument(
        "ids", nargs="+", help="the values of the table's first column"
    )
    edit_parser.add_argument(
        "--set",
        nargs="+",
        required=True,
        type=_parse_assignment,
        metavar="COLUMN=VALUE",
    )
    add_command("load", _run_load, export_parser, schema_parser).add_argument(
        "--mode", choices=("text", "snapshots", "typed"), default="text"
    )
    add_command("resume", _run_resume, export_parser).add_argument(
        "target", help="the folder for tables and log"
    )
    add_command("prepare", _run_prepare, export_parser).add_argument(
        "data_dir", help="a new folder for the tables"
    )

    report_parser = add_command("report", _run_report, policy_parser)
    report_parser.add_argument(
        "name", choices=list(discover_plans()), metavar="name", help="see `list`"
    )
    report_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    for name, converter in REPORT_PARAM_TYPES.items():
        report_parser.add_argument(_format_flag(name), type=converter)

    watch_parser = add_command("watch", _run_watch, export_parser)
    watch_parser.add_argument("job", choices=list(INGEST_JOBS))
    watch_parser.add_argument(
        "--data-dir", help="the tables whose holdings the first run starts from"
    )
    stream_parser = add_command("stream", _run_stream, policy_parser)
    stream_parser.add_argument(
        "inbox", help="the folder with one subfolder per arriving table"
    )
    stream_parser.add_argument(
        "data_dir", help="the folder with the tables that stand still"
    )
    stream_parser.add_argument("job", choices=list(STREAMS))
    for subparser in (watch_parser, stream_parser):
        subparser.add_argument(
            "target", help="the folder for the job's tables and progress"
        )
        subparser.add_argument(
            "--interval", help='such as "1 minute"; without it, catch up and end'
        )
    return parser
