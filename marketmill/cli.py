"""Marketplace analytics on Spark. Paths can point to any storage accessible to Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from marketmill.dashboard import measures
from marketmill.dashboard import queries as dashboard_queries
from marketmill.dashboard.star import Star
from marketmill.learning import queries as learning_queries
from marketmill.plans import build, catalog, checked_star, incremental, ingest, refresh
from marketmill.plans import queries as plan_queries
from marketmill.quality import queries as quality_queries
from marketmill.reports import queries as report_queries
from marketmill.session import build_session, configure_session
from marketmill.sources.database import DatabaseSchema
from marketmill.sources.exports import ExportFile, open_csv_folder, open_record_table
from marketmill.sources.schemas import TABLE_SCHEMAS
from marketmill.sources.tables import Lake, TableFolder
from marketmill.streaming import queries as streaming_queries
from marketmill.streaming.support import Destination
from marketmill.warehouse import queries as warehouse_queries
from marketmill.warehouse.calendar import Calendar
from marketmill.warehouse.models import StoredWarehouse

Arguments = argparse.Namespace

# Exit codes for jobs that completed with a failed data quality check or a missing raw table.
CHECKS_FAILED = 3
TABLES_MISSING = 4


def _collect_query_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


STREAMING_QUERIES = _collect_query_functions(streaming_queries)
QUERIES = STREAMING_QUERIES | _collect_query_functions(
    plan_queries,
    warehouse_queries,
    report_queries,
    dashboard_queries,
    quality_queries,
    learning_queries,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketmill").setLevel(logging.INFO)
    return (
        args.run(
            configure_session(
                SparkSession.getActiveSession() or build_session(args.master)
            ),
            args,
        )
        or 0
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Clean an export's CSV files and overwrite the lake's raw tables."""
    _show(
        ingest.load_export(_open_export_files(spark, args), Lake(spark, args.lake).raw)
    )


def _load_database(spark: SparkSession, args: Arguments) -> None:
    """Clean an export's CSV files and overwrite the raw tables in a SQL database."""
    _show(
        ingest.load_database(
            _open_export_files(spark, args), _open_database(spark, args, "raw")
        )
    )


def _build(spark: SparkSession, args: Arguments) -> None:
    """Build the warehouse from the raw tables and publish its layers to the catalog."""
    lake = Lake(spark, args.lake)
    raw = TableFolder(spark, args.raw) if args.raw else lake.raw
    warehouse = build.build(raw, _read_lookup(spark, args), lake, _build_calendar(args))
    catalog.publish_layers(warehouse, args.prefix)
    _show(build.control_totals(warehouse))


def _build_in_database(spark: SparkSession, args: Arguments) -> None:
    """Build the warehouse from a SQL database's raw schema and overwrite the tables in its gold schema."""
    raw = _open_database(spark, args, "raw")
    lake = Lake(spark, args.lake)
    gold = replace(raw, name=args.gold_schema)
    _show(
        build.build_in_database(
            raw, gold, _read_lookup(spark, args), lake, _build_calendar(args)
        )
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish an existing warehouse's layers to the catalog and output the data dictionary."""
    catalog.publish_layers(_open_warehouse(spark, args), args.prefix)
    _write_or_show(catalog.data_dictionary(spark, args.prefix), args)


def _publish_checked(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of the gold layer that passes all its data quality checks, and quarantine invalid rows."""
    warehouse = _open_warehouse(spark, args)
    _show(
        checked_star.publish_checked_star(warehouse, warehouse.lake).orderBy(
            "table_name", "outcome"
        )
    )


def _check(spark: SparkSession, args: Arguments) -> int:
    """Run all data quality checks on an existing warehouse. Exit with code 3 if any check fails."""
    result = refresh.run_quality_suite(
        _open_warehouse(spark, args), Lake(spark, args.lake).reports
    )
    _show(result.report.orderBy("passed", "table_name", "column_name"))
    return CHECKS_FAILED if result.failed else 0


def _reports(spark: SparkSession, args: Arguments) -> None:
    """Save and print the six business reports."""
    warehouse = _open_warehouse(spark, args)
    for name, report in refresh.store_reports(
        warehouse, warehouse.lake.reports
    ).items():
        print(name)
        _show(report)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the datasets for the dashboard's 18 visuals."""
    _show(
        refresh.store_dashboard(
            _build_star_schema(spark, args), Lake(spark, args.lake).dashboard
        )
    )


def _copy_gold(spark: SparkSession, args: Arguments) -> None:
    """Copy the lake's gold tables to a SQL database, overwriting the existing tables."""
    build.copy_gold_to_database(
        StoredWarehouse(Lake(spark, args.lake)), _open_database(spark, args, "gold")
    )


def _refresh(spark: SparkSession, args: Arguments) -> int:
    """Ingest, build, validate and report. Exit with code 4 if a table was never loaded, or 3 if a check fails."""
    lake = Lake(spark, args.lake)
    result = refresh.refresh(
        _open_export_files(spark, args),
        _read_lookup(spark, args),
        lake,
        _build_calendar(args),
    )
    catalog.publish_layers(StoredWarehouse(lake), args.prefix)
    _show(result.loads)
    _show(result.reports["category_revenue"])
    if result.never_loaded:
        return TABLES_MISSING
    return CHECKS_FAILED if result.quality.failed else 0


def _update(spark: SparkSession, args: Arguments) -> None:
    """Merge order updates into the orders table and recompute the affected fact rows and customers."""
    updates = spark.read.schema(TABLE_SCHEMAS["order_updates"]).parquet(args.updates)
    incremental.apply_order_updates(_open_warehouse(spark, args), updates)
    catalog.publish_layers(_open_warehouse(spark, args), args.prefix)


def _measure(spark: SparkSession, args: Arguments) -> None:
    """Evaluate measures, grouped by the given attributes and filtered by the given slicers."""
    selected_measures = [
        measures.MEASURES_BY_NAME[name] for name in args.measures
    ] or measures.STANDARD_MEASURES
    _write_or_show(
        _build_star_schema(spark, args).measure(selected_measures, args.by), args
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL on an existing warehouse. Reference models by name, optionally qualified by layer."""
    warehouse = _open_warehouse(spark, args)
    warehouse.publish_all()
    catalog.publish_layers(warehouse, args.prefix)
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query directly on a directory of Parquet tables."""
    _write_or_show(QUERIES[args.name](spark, args.tables), args)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job that maintains a table in the lake's live layer."""
    destination = Destination(
        Lake(spark, args.lake).live, args.name.removeprefix("stream_"), args.every
    )
    _show(STREAMING_QUERIES[args.name](spark, args.tables, into=destination))


def _open_export_files(spark: SparkSession, args: Arguments) -> list[ExportFile]:
    if args.records:
        return open_record_table(TableFolder(spark, args.export))
    return open_csv_folder(spark, args.export, file_names=dict(args.file))


def _open_database(spark: SparkSession, args: Arguments, layer: str) -> DatabaseSchema:
    lines = args.properties.read_text().splitlines() if args.properties else []
    properties = dict(_assignment(line) for line in lines if line.strip())
    return DatabaseSchema(
        spark, args.url, args.schema or layer, properties, args.connections
    )


def _read_lookup(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return ingest.read_lookup(spark, args.lookup) if args.lookup else None


def _build_calendar(args: Arguments) -> Calendar:
    return Calendar(args.first_day, args.last_day)


def _open_warehouse(spark: SparkSession, args: Arguments) -> StoredWarehouse:
    return StoredWarehouse(
        Lake(spark, args.lake), args.raw and TableFolder(spark, args.raw)
    )


def _build_star_schema(spark: SparkSession, args: Arguments) -> Star:
    return Star(
        _open_warehouse(spark, args),
        {name: values.split(",") for name, values in args.slice},
    )


def _show(df: DataFrame) -> None:
    df.show(100, truncate=False)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name.strip(), value


_KEY_VALUE_OPTION = {"type": _assignment, "action": "append", "default": []}

_OPTIONS = {
    "export": {"help": "the folder of the export's CSV files"},
    "lake": {"help": "the root folder of the lake"},
    "tables": {"help": "a folder of Parquet tables, each called <table>.parquet"},
    "updates": {"help": "a Parquet table of order updates"},
    "url": {"help": "the JDBC URL of the database"},
    "statement": {"help": "a Spark SQL query"},
    "--file": {
        **_KEY_VALUE_OPTION,
        "metavar": "LAYOUT=FILE",
        "help": "a file that isn't called <layout>.csv",
    },
    "--records": {
        "action": "store_true",
        "help": "read the folder's export_records table instead of CSV files",
    },
    "--lookup": {
        "help": "the English category names, as CSV or Parquet, if not those loaded with the export"
    },
    "--raw": {"help": "the folder of raw tables, if not the lake's own"},
    "--first-day": {
        "type": date.fromisoformat,
        "default": Calendar.first_day,
        "help": "the calendar's first day",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "default": Calendar.last_day,
        "help": "the calendar's last day",
    },
    "--schema": {"help": "the database schema, if it isn't named after the layer"},
    "--gold-schema": {
        "default": "gold",
        "help": "the database schema for the gold tables",
    },
    "--properties": {
        "type": Path,
        "help": "a local file of NAME=VALUE lines, such as user and password",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "the connections to use per table",
    },
    "--slice": {
        **_KEY_VALUE_OPTION,
        "metavar": "ATTRIBUTE=A,B",
        "help": "keep only these values of an attribute",
    },
    "--measures": {
        "nargs": "+",
        "default": [],
        "choices": measures.MEASURES_BY_NAME,
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "--by": {
        "nargs": "+",
        "default": [],
        "metavar": "ATTRIBUTE",
        "help": "the attributes to group by",
    },
    "--prefix": {
        "default": "",
        "help": "what to put before raw, bronze, silver and gold in the catalog",
    },
    "--output": {
        "help": "write the whole result here as Parquet instead of printing its first rows"
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of ending once caught up"
    },
}

_COMMANDS = {
    "ingest": (_ingest, "export lake --file --records"),
    "load-database": (
        _load_database,
        "export url --file --records --schema --properties --connections",
    ),
    "build": (_build, "lake --lookup --raw --first-day --last-day --prefix"),
    "build-in-database": (
        _build_in_database,
        "url lake --lookup --schema --gold-schema --properties --connections --first-day --last-day",
    ),
    "publish": (_publish, "lake --raw --prefix --output"),
    "publish-checked": (_publish_checked, "lake --raw"),
    "check": (_check, "lake --raw"),
    "reports": (_reports, "lake --raw"),
    "dashboard": (_dashboard, "lake --raw --slice"),
    "copy-gold": (_copy_gold, "lake url --schema --properties --connections"),
    "refresh": (
        _refresh,
        "export lake --lookup --file --records --first-day --last-day --prefix",
    ),
    "update": (_update, "updates lake --raw --prefix"),
    "measure": (_measure, "lake --raw --measures --by --slice --output"),
    "sql": (_sql, "lake statement --raw --prefix --output"),
    "query": (_query, "tables --output"),
    "stream": (_stream, "tables lake --every"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketmill", description=__doc__)
    parser.add_argument(
        "--master",
        help="the Spark master, such as 'local[8]'; not needed under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if queries := {"query": QUERIES, "stream": STREAMING_QUERIES}.get(name):
            subparser.add_argument(
                "name", choices=sorted(queries), metavar="name", help="%(choices)s"
            )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
