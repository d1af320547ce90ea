"""Refresh what people read: the quality report, the business reports and the dashboard's datasets."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketmill.dashboard.star import Star
from marketmill.dashboard.visuals import VISUALS, Visual
from marketmill.operators.grouping import summarize
from marketmill.operators.joins import union_all
from marketmill.plans.build import build
from marketmill.plans.ingest import load_export
from marketmill.quality import checks
from marketmill.quality.suite import SUITE
from marketmill.reports.business import standard_reports
from marketmill.session import run_concurrently
from marketmill.sources import files
from marketmill.sources.exports import ExportFile
from marketmill.sources.tables import Lake, TableFolder
from marketmill.warehouse.calendar import Calendar
from marketmill.warehouse.models import RAW_TABLES, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityOutcome:
    """The stored `report` on all assertions, and its rows for those that `failed`."""

    report: DataFrame
    failed: list[Row]


@dataclass(frozen=True)
class RefreshOutcome:
    """What a full refresh produced. The results are incomplete if any raw table was `never_loaded`."""

    loads: DataFrame
    quality: QualityOutcome
    reports: dict[str, DataFrame]
    never_loaded: list[str]


def refresh(
    export: Sequence[ExportFile],
    translation: DataFrame | None,
    lake: Lake,
    calendar: Calendar = Calendar(),
) -> RefreshOutcome:
    """Run everything from the export to the business reports.

    Each stage replaces its output from the stored output of the stage before, so a run that stopped anywhere
    can be started again. Failing assertions are reported, and neither remove rows nor stop the run.
    """
    loads = load_export(export, lake.raw)
    never_loaded = [
        table
        for table in RAW_TABLES
        if not files.list_names(lake.spark, lake.raw.location(table))
    ]
    for table in never_loaded:
        log.warning("%s has never been loaded; building on an empty table", table)
        files.make_folder(lake.spark, lake.raw.location(table))
    warehouse = build(lake.raw, translation, lake, calendar)
    readers_of_gold = (run_quality_suite, store_reports)
    quality, reports = run_concurrently(
        lake.spark, lambda job: job(warehouse, lake.reports), readers_of_gold
    )
    return RefreshOutcome(loads, quality, reports, never_loaded)


def run_quality_suite(warehouse: Warehouse, target: TableFolder) -> QualityOutcome:
    """Run every assertion, store the report, and log a warning for each that fails."""
    report = target.replace("quality_report", checks.report(warehouse.table, SUITE))
    failed = sorted(report.where(~F.col("passed")).collect())
    for check in failed:
        log.warning(
            "%s.%s fails %s: %d",
            check.table_name,
            check.column_name,
            check.check_name,
            check.failures,
        )
    return QualityOutcome(report, failed)


def store_reports(warehouse: Warehouse, target: TableFolder) -> dict[str, DataFrame]:
    """Replace the six business reports, and return them as stored."""
    # A report has a few dozen rows, and keeps their order as a single file.
    reports = {
        name: rows.coalesce(1) for name, rows in standard_reports(warehouse).items()
    }
    return dict(
        zip(
            reports,
            run_concurrently(
                target.spark, lambda name: target.replace(name, reports[name]), reports
            ),
        )
    )


def store_dashboard(star: Star, target: TableFolder) -> DataFrame:
    """Replace the dataset behind each visual, and list each `dataset` with its `page` and stored `row_count`."""

    def store(visual: Visual) -> DataFrame:
        dataset = target.replace(visual.build.__name__, visual.build(star))
        stored = {visual.build.__name__: dataset}
        for excerpt in visual.excerpts:
            stored[excerpt.__name__] = target.replace(
                excerpt.__name__, excerpt(dataset)
            )
        return union_all(
            summarize(
                rows,
                dataset=F.lit(name),
                page=F.lit(visual.page),
                row_count=F.count("*"),
            )
            for name, rows in stored.items()
        )

    return union_all(run_concurrently(target.spark, store, VISUALS))
