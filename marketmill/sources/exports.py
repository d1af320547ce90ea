"""Read export records from CSV files with headers or from a record table."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.session import run_concurrently
from marketmill.sources import files
from marketmill.sources.csv_files import read_records
from marketmill.sources.schemas import EXPORT_LAYOUTS, FileLayout
from marketmill.sources.tables import TableFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportFile:
    """An export file's raw `records` (`record_no` in file order, `record_text`) and its column names in `header`."""

    layout: FileLayout
    header: list[str]
    records: DataFrame

    def __post_init__(self) -> None:
        missing_cols = [
            name
            for name in self.layout.schema.names
            if name not in (*self.header, *self.layout.optional)
        ]
        if missing_cols:
            raise ValueError(
                f"{self.layout.file_name} lacks the required columns {', '.join(missing_cols)}"
            )


def from_record_table(export_records: DataFrame, layout: FileLayout) -> ExportFile:
    """Extract one export file from a batch or streaming table of records."""
    records = export_records.where(F.col("file_name") == layout.file_name)
    return ExportFile(
        layout, layout.schema.names, records.select("record_no", "record_text")
    )


def open_record_table(
    folder: TableFolder, layouts: Sequence[FileLayout] = EXPORT_LAYOUTS
) -> list[ExportFile]:
    """Return one export file per layout from the folder's `export_records` table."""
    export_records = folder.read("export_records")
    return [from_record_table(export_records, layout) for layout in layouts]


def open_csv_folder(
    spark: SparkSession,
    export_dir: str,
    layouts: Sequence[FileLayout] = EXPORT_LAYOUTS,
    file_names: Mapping[str, str] | None = None,
) -> list[ExportFile]:
    """Read the CSV files in `export_dir`, skipping missing files with a warning.

    `file_names` maps layout names to file names, overriding the default `<name>.csv`.
    """
    file_names, layouts_by_path = file_names or {}, {}
    if not files.exists(spark, export_dir):
        raise FileNotFoundError(export_dir)
    if unknown_layouts := file_names.keys() - {layout.name for layout in layouts}:
        raise ValueError(
            f"There is no layout called {', '.join(sorted(unknown_layouts))}"
        )
    for layout in layouts:
        path = (
            f"{export_dir.rstrip('/')}/{file_names.get(layout.name, layout.file_name)}"
        )
        if files.exists(spark, path):
            layouts_by_path[path] = layout
        else:
            log.warning("Skipping %s: there is no %s", layout.table_name, path)
    return run_concurrently(
        spark,
        lambda path: read_csv_file(spark, path, layouts_by_path[path]),
        layouts_by_path,
    )


def read_csv_file(spark: SparkSession, path: str, layout: FileLayout) -> ExportFile:
    """Read a CSV file with a header, or a directory of part files, for parsing with the layout's schema."""
    header, records = read_records(spark, path)
    return ExportFile(
        layout, layout.schema.names if header is None else header, records
    )
