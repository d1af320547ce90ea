"""Tests for reading, cleaning and loading CSV files. All records are synthetic; some are deliberately malformed."""

import csv
import gzip
import random
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from marketmill.operators.cleaning import clean_file
from marketmill.sources import schemas
from marketmill.sources.exports import ExportFile, open_csv_folder, read_csv_file
from tests.comparison import assert_same_rows

TWO_COLUMN_LAYOUT = schemas.CATEGORY_TRANSLATION


def header(layout: schemas.FileLayout) -> str:
    return ",".join(layout.schema.names)


@pytest.fixture
def opened(spark, tmp_path):
    """Return a helper that writes lines to a CSV file and reads it back with the given layout."""

    def write_and_read(layout: schemas.FileLayout, *lines: str) -> ExportFile:
        path = tmp_path / layout.file_name
        path.write_bytes("\n".join(lines).encode())
        return read_csv_file(spark, str(path), layout)

    return write_and_read


@pytest.fixture
def tiny_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


@pytest.mark.parametrize(
    ("quoting", "line_end"), [(csv.QUOTE_MINIMAL, "\r\n"), (csv.QUOTE_ALL, "\n")]
)
def test_arbitrary_text_round_trips_across_input_splits(
    spark, tmp_path, tiny_splits, quoting, line_end
):
    rng = random.Random(5)
    tokens = [
        "a",
        ",",
        '"',
        '"',
        "\\",
        "\n",
        "\n",
        "\r\n",
        " ",
        "\x00",
        "\uffff",
        "\ufeff",
        "#",
        "\U0001f4e6",
    ]
    rows = [
        (f"id{i}", "".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 4, 9, 9, 400]))))
        for i in range(120)
    ]
    path = tmp_path / "pairs.csv"
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, quoting=quoting, lineterminator=line_end).writerows(
            [TWO_COLUMN_LAYOUT.schema.names, *rows]
        )

    assert spark.read.text(str(path)).rdd.getNumPartitions() > 20
    cleaned_df = clean_file(read_csv_file(spark, str(path), TWO_COLUMN_LAYOUT))
    assert_same_rows(
        cleaned_df.collect(),
        [(key, text.strip() if text else None) for key, text in rows],
    )


def test_unclosed_quote_does_not_consume_subsequent_short_records(opened):
    short_records = [f"s{i},1,town" for i in range(50)]
    assert (
        clean_file(
            opened(
                schemas.SELLERS,
                header(schemas.SELLERS),
                'first,1,"cut off',
                *short_records,
            )
        ).count()
        == 50
    )


@pytest.mark.parametrize("other", ["plain", '"two\nlines"'])
def test_unquoted_line_break_is_logged_as_missing_fields(opened, caplog, other):
    opened(
        schemas.SELLERS,
        header(schemas.SELLERS),
        "s1,1,cut\nin two,aa",
        "",
        f"s2,1,{other},aa",
    )
    assert ": 2 records lack fields" in caplog.text


def test_deduplication_keeps_first_record_across_part_files_and_splits(
    spark, tmp_path, tiny_splits
):
    for part in range(3):
        records = [
            f"{(part * 100 + line) // 7},{part * 100 + line},0,town,aa"
            for line in range(100)
        ]
        content = "\n".join([header(schemas.GEOLOCATION), *records]).encode()
        name, content = (
            (f"{part}.csv.gz", gzip.compress(content))
            if part == 1
            else (f"{part}.csv", content)
        )
        (tmp_path / name).write_bytes(content)
    cleaned_df = clean_file(read_csv_file(spark, str(tmp_path), schemas.GEOLOCATION))
    assert {row[0]: row[1] for row in cleaned_df.collect()} == {
        zip_prefix: zip_prefix * 7 for zip_prefix in range(43)
    }


def test_records_do_not_span_part_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        f'{header(TWO_COLUMN_LAYOUT)}\na,"cut off\nb,fine\n'
    )
    (tmp_path / "2.csv").write_text(f'{header(TWO_COLUMN_LAYOUT)}\nc,fine\nd,5"\n')
    assert_same_rows(
        clean_file(read_csv_file(spark, str(tmp_path), TWO_COLUMN_LAYOUT)).collect(),
        [("b", "fine"), ("c", "fine")],
    )


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text(header(TWO_COLUMN_LAYOUT))
    (tmp_path / "2.csv").write_text(",".join(reversed(TWO_COLUMN_LAYOUT.schema.names)))
    with pytest.raises(ValueError, match="same header"):
        read_csv_file(spark, str(tmp_path), TWO_COLUMN_LAYOUT)


@pytest.mark.parametrize("split_bytes", ["200", "5000"])
def test_load_fails_when_split_boundaries_change_between_scans(
    opened, configure, tiny_splits, split_bytes
):
    file = opened(
        TWO_COLUMN_LAYOUT,
        header(TWO_COLUMN_LAYOUT),
        *[f"name{i},english{i}" for i in range(100)],
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    with pytest.raises(SparkRuntimeException, match="changed while it was being read"):
        clean_file(file).collect()


def test_rejects_missing_directory_and_unknown_layout_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_csv_folder(spark, str(tmp_path / "elsewhere"))
    with pytest.raises(ValueError, match="vendors"):
        open_csv_folder(spark, str(tmp_path), file_names={"vendors": "sellers.csv"})


def test_resolves_columns_by_name_and_allows_missing_optional_columns(opened):
    file = opened(
        schemas.PRODUCTS,
        "product_weight_g,note,product_category_name,product_id",
        "250,x,toys,p1",
    )
    assert clean_file(file).collect() == [
        ("p1", "toys", None, None, None, 250.0, None, None, None)
    ]


def test_rejects_file_missing_required_column(opened):
    with pytest.raises(ValueError, match="product_id"):
        opened(schemas.PRODUCTS, "product_category_name", "toys")
