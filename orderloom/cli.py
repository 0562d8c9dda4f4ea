"""Load the marketplace's order warehouse, update its customer mart, and run data quality checks and reports."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import as_utc
from orderloom.mart import history
from orderloom.mart.orders import read_order_tables
from orderloom.plans import mart_update
from orderloom.plans.mart_catch_up import catch_up
from orderloom.plans.mart_takeover import take_over_mart
from orderloom.plans.scheduled_run import load_and_update
from orderloom.plans.warehouse_load import (
    WAREHOUSE_TABLES,
    WarehouseLoad,
    summarize_load,
)
from orderloom.quality.queries import new_source_audit
from orderloom.quality.source_checks import AUDIT_CHECKS
from orderloom.registry import PACKAGES, get_all_queries, get_package_queries
from orderloom.schemas import LEGACY_LOG, LEGACY_MART
from orderloom.session import build_session
from orderloom.sources.delimited import ingest_files
from orderloom.sources.staging import SOURCE_TABLES
from orderloom.sources.tables import SchemaMismatchError, check_types, open_tables
from orderloom.storage import upkeep
from orderloom.storage.catalog import NameInUseError
from orderloom.storage.scratch import scratch_scope
from orderloom.storage.store import (
    ConcurrentPublishError,
    MissingTableError,
    Store,
    publish_table,
)
from orderloom.streaming.live import LIVE_JOBS, LiveInputs

log = logging.getLogger("orderloom")

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

PREVIEW_ROWS = 20
_SOURCE_TABLES = {table.name: table for table in SOURCE_TABLES}


class CommandError(Exception):
    """Raised on invalid command usage or when a blocking check fails."""


def utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def table_name(text: str) -> tuple[str, str]:
    table, catalog_name = text.split("=")
    return table, catalog_name


_TABLE_MAPPING_OPTIONS = {
    "nargs": "+",
    "type": table_name,
    "metavar": "TABLE=SCHEMA.NAME",
}
# Parameters accepted by some built-in queries, mapped to their parsers.
_QUERY_PARAMETERS = {
    "batch_time": utc_time,
    "watermark": utc_time,
    "report_date": date.fromisoformat,
    "start": date.fromisoformat,
    "ranks": int,
    "segments": int,
    "threshold": float,
}
# Required options shared by several commands.
_REQUIRED_OPTIONS = {
    "sources": {
        "help": "where the source tables are: folders or catalog:NAMESPACE, joined by commas"
    },
    "warehouse": {"help": "folder of the warehouse"},
    "mart": {"help": "folder of the mart and its load log"},
    "input": {
        "help": "where the tables to read are: folders or catalog:NAMESPACE, joined by commas"
    },
    "output": {"help": "folder to publish the result in"},
    "store": {"help": "folder in which a job has published tables"},
    "batch-time": {
        "type": utc_time,
        "help": "time to stamp changed rows with, in ISO form; UTC unless it has a zone",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if arguments.command is None:
        print(
            inspect.getdoc(get_all_queries()[arguments.name])
            if arguments.name
            else _format_query_help()
        )
        return 0
    try:
        arguments.command(SparkSession.getActiveSession() or build_session(), arguments)
    except (
        CommandError,
        ConcurrentPublishError,
        MissingTableError,
        NameInUseError,
        SchemaMismatchError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required_options:
            subparser.add_argument(
                f"--{option}", required=True, **_REQUIRED_OPTIONS[option]
            )
        return subparser

    for subparser in (
        add_command("run", _run, "sources", "warehouse", "mart", "batch-time"),
        add_command("load", _load, "sources", "warehouse", "batch-time"),
    ):
        subparser.add_argument(
            "--initial",
            help="existing warehouse tables for the first load to start from",
        )
        subparser.add_argument(
            "--names",
            **_TABLE_MAPPING_OPTIONS,
            default=[],
            help="catalog names to read by and to publish under",
        )

    subparser = add_command("audit", _audit, "sources", "output")
    subparser.add_argument(
        "--fail-on",
        nargs="+",
        default=[],
        choices=AUDIT_CHECKS,
        metavar="CHECK",
        help="%(choices)s",
    )
    subparser = add_command("ingest", _ingest, "output")
    subparser.add_argument("table", choices=_SOURCE_TABLES)
    subparser.add_argument(
        "--files", required=True, help="folder of comma-separated files"
    )

    subparser = add_command("build-mart", _build_mart, "warehouse", "mart")
    subparser.add_argument(
        "--as-of", type=utc_time, help="leave out what was loaded after this time"
    )
    subparser = add_command("take-over-mart", _migrate_mart, "warehouse", "mart")
    subparser.add_argument(
        "--old", required=True, help="where legacy_mart and legacy_mart_log are"
    )
    subparser.add_argument(
        "--names",
        **_TABLE_MAPPING_OPTIONS,
        default=[],
        help="their names, if they are in a catalog",
    )
    add_command("update-mart", _update_mart, "warehouse", "mart")
    add_command("catch-up-mart", _catch_up_mart, "warehouse", "mart")
    subparser = add_command("backfill-mart", _backfill_mart, "warehouse", "mart")
    subparser.add_argument(
        "--months",
        nargs=2,
        required=True,
        metavar=("FIRST", "LAST"),
        help="yyyy-MM, inclusive",
    )
    add_command("verify-mart", _verify_mart, "warehouse", "mart", "output")
    subparser = add_command("mart-changes", _publish_mart_changes, "mart", "output")
    subparser.add_argument(
        "--since-version", type=int, help="by default the last but one"
    )

    subparser = add_command("stream", _stream, "input", "output")
    subparser.add_argument("job", choices=LIVE_JOBS)
    subparser.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of arriving files per table",
    )
    subparser.add_argument(
        "--every", help='keep running, with batches this far apart, such as "1 minute"'
    )
    subparser.add_argument(
        "--files-per-batch", type=int, default=LiveInputs.files_per_batch
    )

    subparser = subparsers.add_parser(
        "list", help="List the ready-made queries, or describe one of them."
    )
    subparser.set_defaults(command=None)
    subparser.add_argument("name", nargs="?", choices=get_all_queries(), metavar="NAME")
    subparser = add_command("query", _query, "input")
    subparser.add_argument("name", choices=get_all_queries(), metavar="NAME")
    subparser.add_argument("--output", **_REQUIRED_OPTIONS["output"])
    for name, converter in _QUERY_PARAMETERS.items():
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=converter,
            help="for queries that take it",
        )

    add_command("tables", _list_tables, "store")
    add_command("register", _register, "store").add_argument(
        "names", **_TABLE_MAPPING_OPTIONS
    )
    add_command("sql", _sql, "store").add_argument("statement")
    add_command("compact", _compact, "store")
    add_command("expired", _list_expired, "store").add_argument(
        "--keep-versions", type=int, default=10
    )
    return parser


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Load the sources into the warehouse, then update the mart."""
    _preview(
        history.compute_control_totals(
            load_and_update(
                _create_warehouse_load(spark, arguments), Store(spark, arguments.mart)
            )
        )
    )


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load the sources into the warehouse, or resume the load for the given batch time."""
    _preview(summarize_load(_create_warehouse_load(spark, arguments).run()))


def _audit(spark: SparkSession, arguments: Arguments) -> None:
    """Run data quality checks on the newest source before it is loaded."""
    report_df = new_source_audit(spark, arguments.sources, arguments.output)
    _preview(report_df)
    failed_checks = [
        row.check_name
        for row in report_df.filter("found > 0").collect()
        if row.check_name in arguments.fail_on
    ]
    if failed_checks:
        raise CommandError(
            f"The source fails these checks: {', '.join(sorted(failed_checks))}."
        )


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest a source table from CSV files, quarantining records that don't match its schema."""
    ingest_files(
        arguments.files, _SOURCE_TABLES[arguments.table], Store(spark, arguments.output)
    )


def _build_mart(spark: SparkSession, arguments: Arguments) -> None:
    """Run a full rebuild of the mart from the warehouse."""
    tables = read_order_tables(spark, arguments.warehouse)
    store = Store(spark, arguments.mart)
    _preview(
        history.compute_control_totals(
            mart_update.build_mart(tables, store, arguments.as_of)
        )
    )


def _migrate_mart(spark: SparkSession, arguments: Arguments) -> None:
    """Migrate a legacy mart and its load log, repairing rows while preserving their IDs."""
    legacy_tables = open_tables(spark, arguments.old, dict(arguments.names))
    check_types(legacy_tables, (LEGACY_MART, LEGACY_LOG))
    tables = read_order_tables(spark, arguments.warehouse)
    store = Store(spark, arguments.mart)
    _preview(
        history.compute_control_totals(
            take_over_mart(
                legacy_tables.read(LEGACY_MART),
                legacy_tables.read(LEGACY_LOG),
                tables,
                store,
            )
        )
    )


def _update_mart(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally update the mart with data loaded after its watermark."""
    tables = read_order_tables(spark, arguments.warehouse)
    store = Store(spark, arguments.mart)
    _preview(history.compute_control_totals(mart_update.update_mart(tables, store)))


def _catch_up_mart(spark: SparkSession, arguments: Arguments) -> None:
    """Catch up a stale mart by processing its backlog of loads in quarterly batches."""
    _preview(
        catch_up(
            read_order_tables(spark, arguments.warehouse), Store(spark, arguments.mart)
        )
    )


def _backfill_mart(spark: SparkSession, arguments: Arguments) -> None:
    """Recompute a range of months, leaving other months unchanged."""
    tables = read_order_tables(spark, arguments.warehouse)
    store = Store(spark, arguments.mart)
    _preview(
        history.compute_control_totals(
            mart_update.backfill_months(tables, store, *arguments.months)
        )
    )


def _verify_mart(spark: SparkSession, arguments: Arguments) -> None:
    """Compare the mart with a full rebuild, publish the mismatched rows, and fail if there are any."""
    drift_df = history.drift(
        Store(spark, arguments.mart).snapshot(),
        read_order_tables(spark, arguments.warehouse),
    )
    if mismatch_count := publish_table(
        "mart_drift", drift_df, arguments.output
    ).count():
        raise CommandError(
            f"{mismatch_count} rows of the mart differ from a full build."
        )


def _publish_mart_changes(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the mart rows that have changed since an earlier version."""
    _preview(
        history.publish_change_feed(
            Store(spark, arguments.mart), arguments.since_version, arguments.output
        )
    )


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Start or resume a streaming job. Without --every, it stops after processing all available files."""
    tables = open_tables(spark, arguments.input)
    store = Store(spark, arguments.output)
    inputs = LiveInputs(arguments.landing, tables, arguments.files_per_batch)
    LIVE_JOBS[arguments.job](inputs).start(store, arguments.every).awaitTermination()


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a built-in query and preview the result. With --output, publish the full result."""
    query = get_all_queries()[arguments.name]
    accepted_params = inspect.signature(query).parameters
    query_kwargs = {
        name: value
        for name in _QUERY_PARAMETERS
        if (value := getattr(arguments, name)) is not None
    }
    if unknown_params := sorted(query_kwargs.keys() - accepted_params.keys()):
        raise CommandError(f"{arguments.name} takes no {', '.join(unknown_params)}.")
    if "output" in accepted_params:
        query_kwargs["output"] = arguments.output
    with scratch_scope(spark):
        result_df = query(spark, arguments.input, **query_kwargs)
        if arguments.output and "output" not in accepted_params:
            result_df = publish_table(arguments.name, result_df, arguments.output)
        _preview(result_df)


def _list_tables(spark: SparkSession, arguments: Arguments) -> None:
    """List the latest snapshot's tables and Parquet directories. Compact the store before external tools read them."""
    snapshot = Store(spark, arguments.store).snapshot()
    print(f"version {snapshot.version}")
    for name, entry in sorted(snapshot.tables.items()):
        print(f"{name} ({len(entry['patches'])} patches)")
        for directory in entry["folders"]:
            print(f"  {snapshot.root}/{directory}")


def _register(spark: SparkSession, arguments: Arguments) -> None:
    """Register published tables in the catalog with their column comments. Later runs keep the entries up to date."""
    upkeep.register(Store(spark, arguments.store), dict(arguments.names))


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a Spark SQL statement against the latest published tables and preview the result."""
    upkeep.create_views(Store(spark, arguments.store).snapshot())
    _preview(spark.sql(arguments.statement))


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact tables that updates have fragmented across multiple directories."""
    upkeep.compact(Store(spark, arguments.store))


def _list_expired(spark: SparkSession, arguments: Arguments) -> None:
    """List directories referenced only by expired versions. Nothing is deleted."""
    for directory in upkeep.find_expired_folders(
        Store(spark, arguments.store), arguments.keep_versions
    ):
        print(directory)


def _format_query_help() -> str:
    lines = []
    for package in PACKAGES:
        lines.append(package)
        lines += [
            f"  {name:29} {inspect.getdoc(query).splitlines()[0]}"
            for name, query in get_package_queries(package).items()
        ]
    return "\n".join(lines)


def _create_warehouse_load(spark: SparkSession, arguments: Arguments) -> WarehouseLoad:
    catalog_names = dict(arguments.names)
    initial_tables = None
    target_names = {
        table.name: catalog_names[table.name]
        for table in WAREHOUSE_TABLES
        if table.name in catalog_names
    }
    if unknown_tables := sorted(
        catalog_names.keys() - target_names.keys() - _SOURCE_TABLES.keys()
    ):
        raise CommandError(f"A load has no table {', '.join(unknown_tables)}.")
    if arguments.initial:
        initial_tables = open_tables(spark, arguments.initial, catalog_names)
        check_types(initial_tables, WAREHOUSE_TABLES)
    sources = open_tables(spark, arguments.sources, catalog_names)
    store = Store(spark, arguments.warehouse)
    return WarehouseLoad(
        sources, store, arguments.batch_time, initial_tables, target_names
    )


def _preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=80)
