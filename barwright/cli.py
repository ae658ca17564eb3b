"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barwright.catalog import get_named_queries
from barwright.operators.registry import CHART_INTERVALS, DEFAULT_DEPTHS, Depths
from barwright.plans import bars, exports, registry
from barwright.plans.csv_import import import_csv
from barwright.plans.database import DatabaseTables, ingest_into_database
from barwright.plans.ingest import run_ingest
from barwright.plans.report_table import build_store_report
from barwright.plans.run_log import log_attempts
from barwright.plans.status import get_store_status
from barwright.session import build_session
from barwright.sources.jdbc import Database
from barwright.sources.store import Store
from barwright.sources.tables import read_present_tables, read_table
from barwright.streaming.ingest import FeedIngest
from barwright.streaming.replay import stream_table

Command = Callable[[SparkSession, argparse.Namespace], None]

_ARGUMENTS = {
    "store": {"help": "the folder of the store"},
    "data": {"help": "a folder of Parquet tables, such as feed.parquet"},
    "target": {"help": "the folder to export to"},
    "database": {
        "type": Path,
        "help": 'a JSON file with the JDBC "url", its "options", and other names for "tables"',
    },
    "work": {"help": "a folder for the rows that are set aside"},
    "exports": {"nargs": "+", "help": "folders that export-captures wrote to"},
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "name",
        "help": "a query that `list` shows",
    },
    "--at": {
        "type": datetime.fromisoformat,
        "help": "the time to record (default: now); repeat it to restart a run",
    },
    "--initial-bars": {
        "type": int,
        "default": DEFAULT_DEPTHS.initial_bars,
        "help": "the depth of a first load",
    },
    "--recent-bars": {
        "type": int,
        "default": DEFAULT_DEPTHS.recent_bars,
        "help": "the depth of a later load",
    },
    "--refresh-bars": {
        "type": int,
        "default": DEFAULT_DEPTHS.refresh_bars,
        "help": "the depth of a later refresh",
    },
    "--all": {
        "action": "store_true",
        "help": "rebuild the whole history of every series",
    },
    "--every": {
        "help": "keep polling at this interval, such as '5 minutes' (default: catch up and end)"
    },
    "--files-per-batch": {"type": int, "help": "the most files that one batch takes"},
    "--symbol": {"help": "export only this chart symbol"},
    "--interval": {
        "choices": list(CHART_INTERVALS),
        "help": "export only this chart interval",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "the first day to report; earlier months aren't read",
    },
    "--until": {
        "type": date.fromisoformat,
        "help": "the last day to report; later months aren't read",
    },
    "--sql": {
        "default": "SELECT * FROM market_report",
        "help": "a statement over the view market_report",
    },
    "--out": {
        "help": "write the result to this new Parquet folder (default: show its first rows)"
    },
}


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def _build_database_tables(args: argparse.Namespace) -> DatabaseTables:
    settings = json.loads(args.database.read_text(encoding="utf-8"))
    table_names = settings.pop("tables", {})
    return DatabaseTables(Database(**settings), **table_names)


def _build_depths(args: argparse.Namespace) -> Depths:
    return Depths(args.initial_bars, args.recent_bars, args.refresh_bars)


def _import_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialise a store from whichever of the series, bars and run_log tables exist in the data folder."""
    tables = read_present_tables(spark, args.data, "series", "bars", "run_log")
    Store(spark, args.store).import_tables(**tables)
    print(f"Imported {', '.join(tables) or 'nothing'}")


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the series in series_requests to the registry."""
    requests = read_table(spark, args.data, "series_requests")
    registry.register_series(Store(spark, args.store), requests, args.at).groupBy(
        "outcome"
    ).count().show()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load feed and captures for every active series, refresh changes, and record outcomes and last-success times."""
    print(f"Run time: {args.at.isoformat()}")
    run_ingest(spark, args.store, args.data, args.at, _build_depths(args))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream files into the store as they land in the feed.parquet folder."""
    feed = stream_table(spark, args.data, "feed", args.files_per_batch)
    FeedIngest(Store.existing(spark, args.store)).start(
        feed, args.every
    ).awaitTermination()


def _load_rows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the positional rows in loader_rows into the bars table."""
    n_bars = bars.load_rows(
        Store.existing(spark, args.store),
        read_table(spark, args.data, "loader_rows"),
        args.at,
    )
    print(f"Inserted or revised {n_bars} bars")


def _record_attempts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Log the load outcomes in the attempts table and update the last-success time of series that succeeded."""
    store = Store.existing(spark, args.store)
    attempts = read_table(spark, args.data, "attempts")
    log_attempts(store, attempts, args.at)
    print(f"Stamped {registry.record_last_successes(store, attempts).count()} series")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute and store the close changes."""
    if args.all:
        bars.rebuild_all_changes(Store.existing(spark, args.store))
    else:
        print(
            f"Updated {bars.refresh_changes(Store.existing(spark, args.store), args.refresh_bars)} bars"
        )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert feed bars missing from the store and recompute the adjacent close changes."""
    affected = bars.backfill_gaps(
        Store.existing(spark, args.store), read_table(spark, args.data, "feed"), args.at
    )
    affected.groupBy("action").count().show()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the store's market report."""
    report = build_store_report(
        Store.existing(spark, args.store), since=args.since, until=args.until
    )
    report.createOrReplaceTempView("market_report")
    _write_or_show(spark.sql(args.sql), args.out)


def _show_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each active series' last success, log rows and bars."""
    _write_or_show(get_store_status(Store.existing(spark, args.store)), args.out)


def _export_bars(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the stored bars as CSV."""
    store = Store.existing(spark, args.store)
    export = exports.export_bars(store.series.read(), store.read_bars(), args.target)
    print(f"Exported {export.n_rows} bars to {export.folder}")


def _export_captures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export each chart's latest capture as CSV. No store is required."""
    export = exports.export_captures(
        read_table(spark, args.data, "captures"),
        args.target,
        args.symbol,
        args.interval,
    )
    print(f"Exported {export.n_rows} bars to {export.folder}")


def _export_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the registry and stored bars to the series and bars tables of a relational database."""
    store = Store.existing(spark, args.store)
    _build_database_tables(args).append(store.series.read(), store.read_bars())


def _import_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialise a store from the series and bars tables of a relational database."""
    tables = _build_database_tables(args)
    Store(spark, args.store).import_tables(
        tables.read_series(spark), tables.read_bars(spark)
    )


def _ingest_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the ingest job against the series, bars and run_log tables of a relational database."""
    print(f"Run time: {args.at.isoformat()}")
    ingest_into_database(
        spark,
        _build_database_tables(args),
        args.data,
        args.work,
        args.at,
        _build_depths(args),
    )


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge chart CSV exports into the bars table."""
    import_csv(Store.existing(spark, args.store), args.exports, args.at).groupBy(
        "action"
    ).count().show()


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the store's folders that are no longer needed, for a retention job to delete."""
    for folder in Store.existing(spark, args.store).unused_folders():
        print(folder)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder without modifying the folder."""
    _write_or_show(get_named_queries()[args.name](spark, args.data), args.out)


_RUN_OPTIONS = ["--at", "--initial-bars", "--recent-bars", "--refresh-bars"]

_COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "import": (_import_store, ["store", "data"]),
    "register": (_register, ["store", "data", "--at"]),
    "ingest": (_ingest, ["store", "data", *_RUN_OPTIONS]),
    "ingest-database": (_ingest_database, ["database", "data", "work", *_RUN_OPTIONS]),
    "stream": (_stream, ["store", "data", "--every", "--files-per-batch"]),
    "load-rows": (_load_rows, ["store", "data", "--at"]),
    "record-attempts": (_record_attempts, ["store", "data", "--at"]),
    "refresh": (_refresh, ["store", "--refresh-bars", "--all"]),
    "backfill": (_backfill, ["store", "data", "--at"]),
    "report": (_report, ["store", "--since", "--until", "--sql", "--out"]),
    "status": (_show_status, ["store", "--out"]),
    "export-bars": (_export_bars, ["store", "target"]),
    "export-captures": (_export_captures, ["data", "target", "--symbol", "--interval"]),
    "export-database": (_export_database, ["store", "database"]),
    "import-database": (_import_database, ["store", "database"]),
    "import-csv": (_import_csv, ["store", "exports", "--at"]),
    "unused": (_list_unused, ["store"]),
    "query": (_run_query, ["name", "data", "--out"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barwright", description="Load, maintain and analyse market price bars."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8] (default: that of spark-submit)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=command, at=datetime.now().replace(microsecond=0))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:<26}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    args.run(spark or build_session(args.master), args)
