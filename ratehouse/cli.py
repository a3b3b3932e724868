"""Command-line interface. A scheduler can safely retry a command after a failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratehouse.functions.times import explode_date_range
from ratehouse.models import queries as model_queries
from ratehouse.plans import queries as plan_queries
from ratehouse.plans.database_loads import (
    load_staged_in_database,
    stage_files_in_database,
)
from ratehouse.plans.dimension import rebuild, repair
from ratehouse.plans.fact import load_payloads
from ratehouse.plans.loads import load_day, load_range, load_staged
from ratehouse.quality import queries as quality_queries
from ratehouse.quality.views import publish_validation_views
from ratehouse.reports import queries as report_queries
from ratehouse.schemas import FACT, INVOICES, STAGING
from ratehouse.session import build_session, pin
from ratehouse.sources import queries as source_queries
from ratehouse.sources.database import Database
from ratehouse.sources.landing import arrival_calendar, stream_deliveries
from ratehouse.sources.publisher import fetch_files
from ratehouse.sources.snapshot import read_table, write_table
from ratehouse.sources.transport import Publisher
from ratehouse.streaming.import_costs import ImportCosts
from ratehouse.streaming.incremental_load import IncrementalLoad, RevisingLoad
from ratehouse.streaming.job import read_parquet_stream
from ratehouse.streaming.rate_alerts import RateMoveAlerts
from ratehouse.streaming.staged_rows import CurrencyHistory, FactUpsert, LoadQuality
from ratehouse.warehouse.layout import Warehouse

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 400

# Streaming jobs that consume typed rows: job name -> (job class, input schema).
_STREAMING_JOBS = {
    FactUpsert.name: (FactUpsert, STAGING),
    CurrencyHistory.name: (CurrencyHistory, STAGING),
    LoadQuality.name: (LoadQuality, STAGING),
    RateMoveAlerts.name: (RateMoveAlerts, FACT),
    ImportCosts.name: (ImportCosts, INVOICES),
}


def get_snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries that run on a snapshot folder, keyed by name."""
    modules = (
        source_queries,
        plan_queries,
        quality_queries,
        report_queries,
        model_queries,
    )
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratehouse").setLevel(logging.INFO)
    return arguments.run(build_session(), arguments) or 0


def _fetch(spark: SparkSession, arguments: Arguments) -> int:
    """Download the files for a date range into the landing folder."""
    dates_df = spark.range(1).select(
        explode_date_range(*_get_date_range(arguments)).alias("run_date")
    )
    publisher = Publisher(arguments.base_url, retry_pause_seconds=arguments.retry_pause)
    outcomes_df = fetch_files(dates_df, publisher, arguments.landing)
    _write_or_show(outcomes_df.orderBy("run_date"), arguments.output)
    return 0 if outcomes_df.filter("outcome = 'failed'").isEmpty() else 1


def _arrivals(spark: SparkSession, arguments: Arguments) -> None:
    """Show which days have a file in the landing folder."""
    calendar_df = arrival_calendar(
        spark, arguments.landing, *_get_date_range(arguments)
    )
    _write_or_show(calendar_df.orderBy("file_date"), arguments.output)


def _daily(spark: SparkSession, arguments: Arguments) -> None:
    """Load one day's file into the staging, dimension and fact tables."""
    load_day(_open_warehouse(spark, arguments), arguments.landing, arguments.day)


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Load the files for a date range in a single run."""
    load_range(
        _open_warehouse(spark, arguments),
        arguments.landing,
        *_get_date_range(arguments),
    )


def _load_staged(spark: SparkSession, arguments: Arguments) -> None:
    """Load a date range from staging into the dimension and fact tables."""
    load_staged(_open_warehouse(spark, arguments), *_get_date_range(arguments))


def _load_payloads(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert a snapshot's JSON payloads into the fact table."""
    payloads_df = read_table(spark, arguments.snapshot, "quote_payloads")
    print(load_payloads(_open_warehouse(spark, arguments), payloads_df))


def _database_load(spark: SparkSession, arguments: Arguments) -> None:
    """Load the files for a date range into a database's staging, dimension and fact tables."""
    database = Database(
        spark, arguments.url, arguments.table_prefix, text_type=arguments.text_type
    )
    date_range = _get_date_range(arguments)
    print(stage_files_in_database(database, arguments.landing, *date_range).report)
    load_staged_in_database(
        database, pin(database.staging.read_range(*date_range)), *date_range
    )


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally load the files that have arrived since the last run."""
    job = (RevisingLoad if arguments.revise_history else IncrementalLoad)(
        _open_warehouse(spark, arguments)
    )
    job.start(
        stream_deliveries(spark, arguments.landing), arguments.every
    ).awaitTermination()


def _stream_rows(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job on the Parquet files that have arrived in a folder."""
    job_class, schema = _STREAMING_JOBS[arguments.job]
    job = job_class(_open_warehouse(spark, arguments))
    job.start(
        read_parquet_stream(spark, arguments.inbox, schema), arguments.every
    ).awaitTermination()


def _rebuild_dimension(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild the currency history from staging, including backdated changes. Reassigns ids."""
    warehouse = _open_warehouse(spark, arguments)
    rebuild(warehouse, warehouse.staging.read())


def _repair_dimension(spark: SparkSession, arguments: Arguments) -> None:
    """Repair gaps, overlaps and incorrect flags in the currency history. Preserves ids."""
    warehouse = _open_warehouse(spark, arguments)
    _write_or_show(
        repair(warehouse, warehouse.fact.read()).filter("action != 'kept'"),
        arguments.output,
    )


def _check(spark: SparkSession, arguments: Arguments) -> None:
    """Publish and show the validation views."""
    for view in publish_validation_views(_open_warehouse(spark, arguments)):
        print(view)
        name = view.split(".")[-1]
        _write_or_show(
            spark.table(view), arguments.output and f"{arguments.output}/{name}"
        )


def _snapshot(spark: SparkSession, arguments: Arguments) -> None:
    """Export the staging, dimension and fact tables to a snapshot folder."""
    warehouse = _open_warehouse(spark, arguments)
    write_table(warehouse.staging.read(), arguments.snapshot, "staged_quotes")
    write_table(warehouse.dimension.read(), arguments.snapshot, "currency_versions")
    write_table(warehouse.fact.read(), arguments.snapshot, "closing_quotes")


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a check, report or estimate on a snapshot folder."""
    _write_or_show(
        get_snapshot_queries()[arguments.name](spark, arguments.snapshot),
        arguments.output,
    )


def _open_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    warehouse = Warehouse(spark, arguments.warehouse, arguments.schema_prefix)
    warehouse.create()
    return warehouse


def _get_date_range(arguments: Arguments) -> tuple[date, date]:
    return arguments.first, arguments.last or arguments.first


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parent_parser(**help_by_option: str) -> argparse.ArgumentParser:
    """Build a parent parser with required options shared by several commands."""
    parser = argparse.ArgumentParser(add_help=False)
    for name, help_text in help_by_option.items():
        parser.add_argument(f"--{name}", required=True, help=help_text)
    return parser


def _format_query_list() -> str:
    queries = sorted(get_snapshot_queries().items())
    lines = (
        f"  {name}\n      {query.__doc__.splitlines()[0]}" for name, query in queries
    )
    return "queries:\n" + "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    landing = _build_parent_parser(landing="folder of the daily files")
    snapshot = _build_parent_parser(snapshot="folder of <table>.parquet exports")
    inbox = _build_parent_parser(inbox="folder in which Parquet files arrive")
    warehouse = _build_parent_parser(warehouse="folder of the warehouse's tables")
    warehouse.add_argument(
        "--schema-prefix", default="", help="start of its schemas' names"
    )
    date_range = _build_parent_parser()
    date_range.add_argument(
        "--first", type=date.fromisoformat, required=True, help="yyyy-MM-dd"
    )
    date_range.add_argument(
        "--last", type=date.fromisoformat, help="by default the first day"
    )
    output = _build_parent_parser()
    output.add_argument(
        "--output", help="a new folder for the whole result; else its start is shown"
    )
    trigger = _build_parent_parser()
    trigger.add_argument(
        "--every", help="keep running, with an interval such as '5 minutes'"
    )

    parser = argparse.ArgumentParser(prog="ratehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        return subparser

    fetch = add_command("fetch", _fetch, landing, date_range, output)
    fetch.add_argument("--base-url", required=True, help="what precedes yyyyMMdd.csv")
    fetch.add_argument(
        "--retry-pause",
        type=float,
        default=Publisher.retry_pause_seconds,
        help="in seconds",
    )
    add_command("arrivals", _arrivals, landing, date_range, output)
    daily = add_command("daily", _daily, warehouse, landing)
    daily.add_argument(
        "--day", type=date.fromisoformat, required=True, help="yyyy-MM-dd"
    )
    add_command("backfill", _backfill, warehouse, landing, date_range)
    add_command("load-staged", _load_staged, warehouse, date_range)
    add_command("load-payloads", _load_payloads, warehouse, snapshot)
    database = add_command("database-load", _database_load, landing, date_range)
    database.add_argument(
        "--url", required=True, help="the JDBC address of the database"
    )
    database.add_argument(
        "--table-prefix", default="", help="start of its tables' names"
    )
    database.add_argument(
        "--text-type", default=Database.text_type, help="its type for long text"
    )
    stream = add_command("stream", _stream, warehouse, landing, trigger)
    stream.add_argument(
        "--revise-history", action="store_true", help="take backdated changes in"
    )
    stream_rows = add_command("stream-rows", _stream_rows, warehouse, inbox, trigger)
    stream_rows.add_argument("job", choices=_STREAMING_JOBS)
    add_command("rebuild-dimension", _rebuild_dimension, warehouse)
    add_command("repair-dimension", _repair_dimension, warehouse, output)
    add_command("check", _check, warehouse, output)
    add_command("snapshot", _snapshot, warehouse, snapshot)
    query = add_command("query", _query, snapshot, output)
    query.add_argument("name", choices=sorted(get_snapshot_queries()), metavar="name")
    query.epilog, query.formatter_class = (
        _format_query_list(),
        argparse.RawDescriptionHelpFormatter,
    )
    return parser
