"""Parse, validate and deduplicate an export's text records into typed rows.

Missing-value markers are matched before trimming, so a padded `NA` stays a string. Records are duplicates if
their trimmed fields are equal, comparing numbers by value and everything else as text. Two records that differ
only in unparseable values therefore remain separate rows, even though they look identical after casting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmill.functions.coercion import lost_in_typing, null_if_missing, read_as
from marketmill.functions.csv_text import is_well_quoted, split_fields, unquote
from marketmill.functions.rules import first_match
from marketmill.functions.text import is_blank, strip
from marketmill.operators.grouping import first_per_key, summarize
from marketmill.sources.exports import ExportFile
from marketmill.sources.schemas import GEOLOCATION, TEXT


def is_accepted() -> Column:
    """Return whether a record passed validation and can be loaded."""
    return F.col("rejection").isNull()


def validate_records(file: ExportFile) -> DataFrame:
    """Split non-blank records into `fields` and add a `rejection` reason to those that can't be loaded."""
    text = F.col("record_text")
    rejection_rules = {
        "broken_quoting": ~is_well_quoted(text),
        "surplus_fields": F.size("fields") > len(file.header),
    }
    split_df = file.records.where(~is_blank(text)).withColumn(
        "fields", split_fields(text)
    )
    return split_df.withColumn("rejection", first_match(rejection_rules))


def strip_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing whitespace. Whitespace-only strings become empty, not null."""
    return df.withColumns({name: strip(F.col(name)) for name in columns})


def residual_column_name(column: str) -> str:
    """Return the name of the column where `coerce` stores the information lost in casting."""
    return f"{column}_leftover"


def coerce(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the schema's types. Unparseable values become null and their rows are kept.

    Each cast column gets a residual column, so the pair still distinguishes different source values.
    """
    target_types = {
        field.name: field.dataType for field in schema if field.dataType != TEXT
    }
    return (
        df.withColumns(
            {residual_column_name(name): F.col(name) for name in target_types}
        )
        .withColumns(
            {
                name: read_as(F.col(name), data_type)
                for name, data_type in target_types.items()
            }
        )
        .withColumns(
            {
                residual_column_name(name): lost_in_typing(
                    F.col(residual_column_name(name)), F.col(name), data_type
                )
                for name, data_type in target_types.items()
            }
        )
    )


def parse_records(file: ExportFile) -> DataFrame:
    """Return each record's `record_no`, its `rejection`, and the parsed columns that form its deduplication key.

    All data columns of a rejected record are null, as is any column missing from the file or the record.
    """
    schema = file.layout.schema
    # A single expression for all fields keeps the generated code under the JVM's size limit for compilation.
    field_values = F.when(
        is_accepted(), F.transform(F.transform("fields", unquote), null_if_missing)
    )
    columns = [
        (
            F.get("texts", file.header.index(name))
            if name in file.header
            else F.lit(None).cast(TEXT)
        ).alias(name)
        for name in schema.names
    ]
    records = (
        validate_records(file)
        .withColumn("texts", field_values)
        .select("record_no", "rejection", *columns)
    )
    return coerce(strip_strings(records, schema.names), schema)


def deduplicate_records(file: ExportFile) -> DataFrame:
    """Deduplicate the parsed records. `copies` is the number of source records each row represents.

    Rejected records are kept as one row per `rejection`, so `copies` sums to the number of records read.
    """
    records = parse_records(file)
    if file.layout.one_row_per:
        return first_per_key(
            records, ["rejection", file.layout.one_row_per], "record_no"
        )
    return summarize(records, *records.drop("record_no").columns, copies=F.count("*"))


def select_accepted_rows(records: DataFrame, schema: StructType) -> DataFrame:
    """Filter deduplicated records to the accepted ones and select the schema's columns."""
    return records.where(is_accepted()).select(*schema.names)


def clean_file(file: ExportFile) -> DataFrame:
    """Return the accepted, deduplicated rows for the file's raw table."""
    return select_accepted_rows(deduplicate_records(file), file.layout.schema)


def first_reading_per_zip(geolocation_points: DataFrame) -> DataFrame:
    """Return the first typed geolocation row per zip prefix by `line_no`, without validating its coordinates."""
    return first_per_key(geolocation_points, [GEOLOCATION.one_row_per], "line_no").drop(
        "copies"
    )
