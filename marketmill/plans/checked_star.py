"""Publish a star schema that passes every gold assertion, and quarantine the rows that fail.

BI tools reject a many-to-one relationship with duplicate keys. Gold retains such rows so the quality checks can detect
them, so BI tools should use this copy instead. No values are modified and no metrics are recomputed.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.numbers import MONEY_TOTAL, money_total
from marketmill.functions.rules import first_match
from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.joins import splittable_join, union_all
from marketmill.quality import checks
from marketmill.quality.suite import PRIMARY_KEYS, SUITE
from marketmill.session import run_concurrently, create_work_dir
from marketmill.sources.tables import Lake, TableFolder
from marketmill.warehouse.models import FACT_TABLE, LAYERS, Warehouse

GOLD_CHECKS = tuple(check for check in SUITE if check.table in LAYERS["gold"])
PUBLISHED = "published"

_COPIES_PER_ROW = 10_000

# The star schema is mostly key columns, which compress poorly with Spark's default codec.
_CODEC = "zstd"

# Maximum size, in 64-bit words, of the broadcast bitmap of suspect keys.
_MARK_WORDS = 2**21


def publish_checked_star(warehouse: Warehouse, lake: Lake) -> DataFrame:
    """Overwrite the lake's `checked` and `quarantine` tables, and return written row counts by table and `outcome`.

    Exact duplicates are reduced to one row, and the extras get the outcome `copy`. Each remaining row's outcome is its
    first failed check, with the fact table's foreign keys validated against the published dimensions. Nothing is
    overwritten unless the new tables pass all gold assertions. The output doesn't depend on previous runs, so an
    interrupted run is safe to retry.
    """
    spark, validated_dfs = warehouse.spark, {}

    def get_valid_rows(model: str) -> DataFrame:
        return (
            validated_dfs[model]
            .where(F.col("outcome") == PUBLISHED)
            .drop("outcome", "copies")
        )

    def validate_model(model: str) -> DataFrame:
        return _judged(
            warehouse.table(model),
            model,
            {parent: get_valid_rows(parent) for parent in validated_dfs},
        )

    for models in [model for model in LAYERS["gold"] if model != FACT_TABLE], [
        FACT_TABLE
    ]:
        validated_dfs.update(
            zip(models, run_concurrently(spark, validate_model, models))
        )
    if (
        failed_checks := checks.report(get_valid_rows, GOLD_CHECKS)
        .where(~F.col("passed"))
        .collect()
    ):
        raise RuntimeError(
            f"The star was not published, because it fails {failed_checks}"
        )

    def write_model(model: str) -> DataFrame:
        invalid_df = (
            validated_dfs[model].where(F.col("outcome") != PUBLISHED).drop("copies")
        )
        quarantined_df = lake.quarantine.replace(
            model,
            invalid_df.unionByName(_expand_duplicates(validated_dfs[model])),
            _CODEC,
        )
        valid_df = lake.checked.replace(model, get_valid_rows(model), _CODEC)
        rows = quarantined_df.unionByName(
            valid_df.withColumn("outcome", F.lit(PUBLISHED))
        )
        revenue = (
            money_total("price")
            if model == FACT_TABLE
            else F.lit(None).cast(MONEY_TOTAL)
        )
        return summarize(
            rows,
            *alias_columns(table_name=F.lit(model)),
            "outcome",
            row_count=F.count("*"),
            revenue=revenue,
        )

    return union_all(run_concurrently(spark, write_model, validated_dfs))


def _judged(rows: DataFrame, model: str, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate and validate rows, adding each row's occurrence count (`copies`) and validation `outcome`.

    Duplicate and orphaned keys are detected from the key columns alone. Only rows that may contain such a key are
    grouped and joined in full; the rest can only fail row-level checks and are never shuffled.
    """
    spark = rows.sparkSession
    materialize = partial(
        TableFolder(spark, create_work_dir(spark, model)).replace, compression=_CODEC
    )
    rows = materialize("rows", rows)
    model_checks = [check for check in GOLD_CHECKS if check.table == model]
    hash_counts = summarize(
        rows,
        *alias_columns(
            mark=_hash_column_value(F.lit(PRIMARY_KEYS[model]), PRIMARY_KEYS[model])
        ),
        rows=F.count("*"),
    )
    suspect_hashes = hash_counts.where(F.col("rows") > 1).select("mark")
    if foreign_key_checks := [check for check in model_checks if check.parent]:
        orphans = materialize(
            "orphans",
            checks.find_failing_values(
                {**parents, model: rows}.get, foreign_key_checks
            ),
        )
        suspect_hashes = suspect_hashes.union(
            orphans.select(_hash_column_value(F.col("column_name"), "value"))
        )
    key_columns = [check.column for check in model_checks if check.by_value]
    flagged_df = _flag_suspect_rows(
        rows, key_columns, materialize("marks", _build_bitmap(suspect_hashes))
    )

    validated_df = suspect_df = materialize(
        "suspects",
        summarize(flagged_df.where("is_suspect"), *rows.columns, copies=F.count("*")),
    )
    violations: dict[str, list[Column]] = {"not_null": []}
    for index, check in enumerate(model_checks):
        match_col = f"found_{index}"
        if check.parent:
            key = (
                F.col("value")
                .try_cast(rows.schema[check.column].dataType)
                .alias(check.column)
            )
            invalid_keys = orphans.where(F.col("column_name") == check.column).select(
                key, F.col("rows").alias(match_col)
            )
            validated_df = splittable_join(validated_df, invalid_keys, check.column)
            violation = F.isnotnull(match_col)
        elif check.allowed_rows:
            invalid_keys = summarize(
                suspect_df, check.column, **{match_col: F.count("*")}
            ).where(F.col(match_col) > check.allowed_rows)
            validated_df = splittable_join(validated_df, invalid_keys, check.column)
            violation = F.isnotnull(match_col)
        else:
            violation = check.picks()
        violations.setdefault(check.name, []).append(violation)
    non_suspect_df = flagged_df.where(~F.col("is_suspect")).select(
        *rows.columns, F.lit(1).alias("copies")
    )
    validated_df = materialize("judged", validated_df).unionByName(
        non_suspect_df, allowMissingColumns=True
    )
    outcome = first_match(
        {name: reduce(or_, conditions) for name, conditions in violations.items()},
        PUBLISHED,
    )
    return validated_df.select(*rows.columns, "copies", outcome.alias("outcome"))


def _hash_column_value(column_name: Column, value: str) -> Column:
    return F.xxhash64(column_name, F.col(value).cast("string"))


def _bit_position(mark: Column) -> dict[str, Column]:
    return {
        "word": F.pmod(F.shiftright(mark, 6), F.lit(_MARK_WORDS)),
        "bit": mark.bitwiseAND(63).cast("int"),
    }


def _build_bitmap(hashes: DataFrame) -> DataFrame:
    bit_positions = hashes.withColumns(_bit_position(F.col("mark")))
    return summarize(bit_positions, "word", bits=F.bit_or(F.expr("shiftleft(1L, bit)")))


def _flag_suspect_rows(
    rows: DataFrame, columns: Sequence[str], bits: DataFrame
) -> DataFrame:
    """Add `is_suspect`, true if any value in `columns` hashes to a set bit. False positives only cost extra checks."""
    rows = rows.withColumn("is_suspect", F.lit(False))
    for column in columns:
        joined = rows.withColumns(
            _bit_position(_hash_column_value(F.lit(column), column))
        ).join(F.broadcast(bits), "word", "left")
        is_bit_set = F.bit_get("bits", "bit").eqNullSafe(1)
        rows = joined.withColumn("is_suspect", F.col("is_suspect") | is_bit_set).drop(
            "word", "bit", "bits"
        )
    return rows


def _expand_duplicates(validated_df: DataFrame) -> DataFrame:
    """Emit each row `copies - 1` times. Heavily duplicated rows are split into chunks and written by many tasks."""
    chunk_starts = F.explode(F.sequence(F.lit(2), "copies", F.lit(_COPIES_PER_ROW)))
    chunks = validated_df.where(F.col("copies") > 1).withColumn("start", chunk_starts)
    chunks = chunks.repartition(
        validated_df.sparkSession.sparkContext.defaultParallelism
    )
    copy_numbers = F.sequence(
        "start", F.least(F.col("start") + _COPIES_PER_ROW - 1, "copies")
    )
    return (
        chunks.withColumn("copy", F.explode(copy_numbers))
        .withColumn("outcome", F.lit("copy"))
        .drop("copies", "start", "copy")
    )
