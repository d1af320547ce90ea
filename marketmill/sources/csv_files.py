"""Read records in parallel from a UTF-8 CSV file of any size that has a header row.

With `multiLine`, Spark's CSV source reads each file in a single task. This module instead scans the file as
splittable text and reassembles only the records that span multiple lines.

Malformed quoting can make record boundaries ambiguous. These cases are logged and resolved as follows:

- A record with an improperly terminated quoted field is merged with the following lines that have too few fields.
- A correctly quoted record may contain lines that look like complete records.
- In either case, if most lines look like records, the quotes are treated as stray and each line is read separately.
- A record split by an unquoted line break is indistinguishable from two records with missing fields, and read as such.
"""

import csv
import logging
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketmill.functions.csv_text import (
    closes_quoted_field,
    comma_count,
    continues_quoted_field,
    is_well_quoted,
    is_complete_record,
    leaves_field_open,
    opens_quoted_field,
)
from marketmill.functions.rules import first_match
from marketmill.functions.text import is_blank
from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.sequences import MAX_BROADCAST_BLOCKS, BlockedSequence
from marketmill.session import checkpoint

log = logging.getLogger(__name__)

_PARSE_WARNINGS = {
    "broken": "records with broken quoting are rejected together with the short lines after them",
    "nesting": "records have quoted lines that look like records of their own",
    "stray": "opening quotes are taken for strays, because the lines after them look like records",
}


def read_records(spark: SparkSession, path: str) -> tuple[list[str] | None, DataFrame]:
    """Return the header (None for an empty file) and each `record_text`, with its first line number as `record_no`.

    The path may be a directory of part files that all have the same header. Parts are ordered by file name.
    """
    text_df = spark.read.text(path, lineSep="\n")
    # The IDs depend only on the scan order of immutable files, so they are stable across task retries.
    lines = text_df.selectExpr(
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS scan_id",
        "value AS text",
    )
    first_line = text_df.where(F.col("_metadata.file_block_start") == 0).first()
    if not first_line:
        return None, lines.selectExpr("scan_id AS record_no", "text AS record_text")
    header = [name.strip() for name in next(csv.reader([first_line.value]))]
    num_fields = max(len(header), 1)
    splits = _describe_splits(lines, num_fields)
    if len({split.first_line for split in splits if split.split == 0}) > 1:
        raise ValueError(f"The parts of {path} don't all start with the same header")

    numbered_lines = _add_line_numbers(lines, splits)
    if any(split.leaves_field_open for split in splits):
        records, num_short = _assemble_records(
            numbered_lines, len(splits), num_fields, path
        )
    else:
        records = numbered_lines.where(~F.col("is_header"))
        num_short = sum(split.short_lines for split in splits)
    if num_short:
        log.warning(
            "%s: %d records lack fields; a line break outside quotes may have cut some in two",
            path,
            num_short,
        )
    return header, records.select(
        *alias_columns(record_no=F.col("line_no"), record_text=_chomp(F.col("text")))
    )


def _chomp(text: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _has_unclosed_quote(line: Column) -> Column:
    return leaves_field_open(line) & ~is_well_quoted(_chomp(line))


def _has_missing_fields(line: Column, num_fields: int) -> Column:
    return (comma_count(line) < num_fields - 1) & ~is_blank(line)


def _describe_splits(lines: DataFrame, num_fields: int) -> list[Row]:
    """Collect per-split statistics in file order. Like the first pass of `zipWithIndex`, this collects no lines."""
    split_stats = summarize(
        lines,
        "part",
        "split",
        first_id=F.min("scan_id"),
        lines=F.count("*"),
        first_line=F.min_by(F.xxhash64(_chomp(F.col("text"))), "scan_id"),
        short_lines=F.count_if(_has_missing_fields(F.col("text"), num_fields)),
        leaves_field_open=F.bool_or(_has_unclosed_quote(F.col("text"))),
    )
    return sorted(split_stats.collect())


def _add_line_numbers(lines: DataFrame, splits: list[Row]) -> DataFrame:
    """Return each line's `text`, `line_no` and `is_header`, with its split index as `block`."""
    columns = {
        name: [split[name] for split in splits]
        for name in ("part", "split", "first_id", "lines")
    }
    columns["first_line_no"] = list(accumulate(columns["lines"][:-1], initial=1))
    columns["block"] = pa.array(range(len(splits)), pa.int32())
    offsets = lines.sparkSession.createDataFrame(pa.table(columns))
    if len(splits) <= MAX_BROADCAST_BLOCKS:
        offsets = F.broadcast(offsets)

    index_in_split = F.col("scan_id") - F.col("first_id")
    index_in_split = F.when(
        index_in_split.between(0, F.col("lines") - 1), index_in_split
    ).otherwise(
        F.raise_error(
            F.concat("part", F.lit(" or its splits changed while it was being read"))
        )
    )
    return lines.join(offsets, ["part", "split"], "left").select(
        "block",
        "text",
        *alias_columns(
            line_no=F.col("first_line_no") + index_in_split,
            is_header=F.col("split") + index_in_split == 0,
        ),
    )


def _assemble_records(
    lines: DataFrame, num_splits: int, num_fields: int, path: str
) -> tuple[DataFrame, int]:
    """Return the records, numbered by their first line, and the count of single-line records with missing fields."""
    lines = lines.withColumn(
        "is_whole", F.col("is_header") | is_complete_record(F.col("text"), num_fields)
    )
    boundaries = checkpoint(_find_boundary_lines(lines, num_fields))
    spans = checkpoint(
        _find_multiline_spans(
            BlockedSequence(boundaries.drop("text"), [F.col("line_no")], num_splits)
        )
    )
    span_lines = _explode_spans(spans.where(F.col("kind") != "stray"))
    fragments = boundaries.where(~F.col("is_whole")).select("line_no", "text")

    short_lines = fragments.where(_has_missing_fields(F.col("text"), num_fields)).join(
        span_lines, "line_no", "anti"
    )
    kinds = spans.select("kind", "first").union(
        short_lines.select(F.lit("short"), "line_no")
    )
    counts = {}
    for kind, count, line_no in sorted(
        summarize(kinds, "kind", count=F.count("*"), line_no=F.min("first")).collect()
    ):
        counts[kind] = count
        if kind in _PARSE_WARNINGS:
            log.warning(
                "%s, from line %d: %d %s", path, line_no, count, _PARSE_WARNINGS[kind]
            )

    intact = lines.where(F.col("is_whole") & ~F.col("is_header")).select(
        "line_no", "text"
    )
    if "nesting" in counts:
        nested = _explode_spans(spans.where(F.col("kind") == "nesting"))
        fragments = fragments.union(intact.join(nested, "line_no", "semi"))
        intact = intact.join(nested, "line_no", "anti")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n"
    )
    reassembled = summarize(
        fragments.join(span_lines, "line_no", "left"),
        F.coalesce("first", "line_no"),
        text=text,
    )
    return intact.union(reassembled), counts.get("short", 0)


def _find_boundary_lines(lines: DataFrame, num_fields: int) -> DataFrame:
    """Return the lines that can affect record boundaries. `text` is null for lines that are complete records."""
    text = F.col("text")
    is_fragment = ~F.col("is_whole")
    is_transition = F.col("is_header") | ~continues_quoted_field(text)
    return lines.where(is_fragment | is_transition).select(
        "block",
        "line_no",
        "is_whole",
        *alias_columns(
            text=F.when(is_fragment, text),
            is_turn=is_transition,
            opens=is_fragment & opens_quoted_field(text),
            closes=is_fragment & closes_quoted_field(text),
            is_unfinished=is_fragment & _has_unclosed_quote(text),
            is_short=is_fragment & (comma_count(text) < num_fields - 1),
            has_most_fields=2 * (comma_count(text) + 1) > num_fields,
        ),
    )


def _find_multiline_spans(lines: BlockedSequence) -> DataFrame:
    """Return each multiline record's `first` and `last` line and its `kind`: `sound` or a `_PARSE_WARNINGS` key.

    Lines that open and close a quoted field alternate. Most lines with quotes can only open, only close or do
    neither, which fixes the parity of the ambiguous lines that could do either. A truncated record therefore doesn't
    affect how the rest of the file is parsed.
    """
    line_no, turn_no, part_no, opens, closes = map(
        F.col, ("line_no", "turn_no", "part_no", "opens", "closes")
    )
    indexed = lines.with_running_totals(
        turn_no=F.col("is_turn").cast("int"), part_no=(~F.col("is_whole")).cast("int")
    )
    anchored = indexed.with_running_maxima(
        certain_opening=F.when(
            F.col("is_turn"), F.when(~opens, turn_no + 1).when(~closes, turn_no)
        ),
        run_start=F.when(
            F.col("is_unfinished") | ~F.col("is_short"),
            F.struct("line_no", "part_no", "is_unfinished"),
        ),
    )

    # Group each line twice: by its open/close quote pair, and by the consecutive run of lines after an unclosed quote.
    pair = F.when(
        opens | closes, turn_no - F.pmod(turn_no - F.col("certain_opening"), F.lit(2))
    )
    start = F.col("run_start")
    run = F.when(
        start["is_unfinished"]
        & (line_no - start["line_no"] == part_no - start["part_no"]),
        start["line_no"],
    )
    keyed = anchored.rows.select(
        "*",
        F.stack(F.lit(2), F.lit(False), pair, F.lit(True), run).alias(
            "is_run", "group"
        ),
    )

    is_run = F.col("is_run")
    num_lines = F.max(line_no) - F.min(line_no) + 1
    num_intact = num_lines - (F.max(part_no) - F.min(part_no) + 1)
    num_record_like = F.when(is_run, F.count_if("has_most_fields") - 2).otherwise(
        num_intact
    )
    kind = first_match(
        {
            "stray": 2 * num_record_like > num_lines,
            "broken": is_run,
            "nesting": num_intact > 0,
        },
        "sound",
    )
    span_aggs = {"first": F.min(line_no), "last": F.max(line_no), "kind": kind}
    spans = summarize(
        keyed.where(F.col("group").isNotNull()), is_run, "group", **span_aggs
    )
    spans = checkpoint(
        spans.where(F.col("first") < F.col("last")).select(*span_aggs, is_run)
    )

    quoted_lines = _explode_spans(
        spans.where(~is_run & (F.col("kind") != "stray"))
    ).select(line_no.alias("first"))
    return spans.where(~is_run).union(
        spans.where(is_run).join(quoted_lines, "first", "anti")
    )


def _explode_spans(spans: DataFrame) -> DataFrame:
    return spans.select(
        "first", F.explode(F.sequence("first", "last")).alias("line_no")
    )
