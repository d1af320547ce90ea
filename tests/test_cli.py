"""End-to-end CLI tests, from CSV input files to printed output."""

import csv
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketmill import cli
from marketmill.sources.schemas import TABLE_SCHEMAS
from marketmill.sources.tables import Lake
from tests import marketplaces
from tests.comparison import assert_matches_spec


def write_export(export_dir: Path, tables: marketplaces.Tables) -> None:
    for table, rows in tables.items():
        with (export_dir / f"{table.removeprefix('raw_')}.csv").open(
            "w", newline=""
        ) as file:
            writer = csv.DictWriter(file, TABLE_SCHEMAS[table].names)
            writer.writeheader()
            writer.writerows(marketplaces.arrow_table(table, rows).to_pylist())


def run(*args: object) -> int:
    return cli.main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Lake:
    """Return a lake refreshed from a CSV export of the clean dataset, with the payments file missing."""
    export_dir = tmp_path_factory.mktemp("export")
    lake_dir = tmp_path_factory.mktemp("lake")
    write_export(
        export_dir,
        {
            table: rows
            for table, rows in marketplaces.CLEAN_TABLES.items()
            if table != "raw_order_payments"
        },
    )
    assert (
        run(
            "refresh",
            export_dir,
            lake_dir,
            "--lookup",
            export_dir / "category_translation.csv",
        )
        == cli.TABLES_MISSING
    )
    return Lake(spark, str(lake_dir))


def test_refresh_writes_sorted_reports(refreshed):
    assert len(refreshed.reports.tables()) == 7
    report_rows = refreshed.reports.read("category_revenue").collect()
    assert [(row.product_category, row.total_revenue) for row in report_rows] == [
        ("alpha", Decimal("950.01")),
        ("cat_b", Decimal("100.00")),
        ("unknown", Decimal("30.00")),
    ]


def test_measure_parses_slicer_arguments(refreshed, capsys):
    slicers = ("--slice", "year=2017,2018", "--slice", "seller_tier=Bronze")
    assert (
        run(
            "measure",
            refreshed.root,
            "--measures",
            "total_revenue",
            "--by",
            "product_category",
            *slicers,
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "50.01" in stdout and "30.00" in stdout and "cat_b" not in stdout


def test_measure_computes_mom_change_when_previous_month_is_filtered_out(
    refreshed, tmp_path
):
    args = (
        "--measures",
        "previous_revenue",
        "revenue_mom",
        "--slice",
        "year_month=2018-02",
    )
    assert run("measure", refreshed.root, *args, "--output", tmp_path / "out") == 0
    assert pq.read_table(tmp_path / "out").to_pylist() == [
        {"previous_revenue": Decimal("1050.01"), "revenue_mom": -1}
    ]


def test_publish_commands_write_data_dictionary_and_validated_tables(
    refreshed, tmp_path
):
    assert (
        run(
            "publish",
            refreshed.root,
            "--prefix",
            "shown_",
            "--output",
            tmp_path / "dictionary",
        )
        == 0
    )
    assert len(pq.read_table(tmp_path / "dictionary")["table_name"].unique()) == 22
    assert run("publish-checked", refreshed.root) == 0
    assert refreshed.checked.read("gld_fact_orders").count() == 4


def test_sql_can_query_views_and_gold_database(refreshed, tmp_path):
    statement = "SELECT sum(price)::NUMERIC(12,2) AS n FROM gold.gld_fact_orders JOIN brz_orders USING (order_id)"
    assert run("sql", refreshed.root, statement, "--output", tmp_path / "result") == 0
    assert pq.read_table(tmp_path / "result").to_pylist() == [{"n": Decimal("1080.01")}]


def test_check_fails_after_update_introduces_orphan_key(
    spark, tidy_dir, tmp_path, lake
):
    common_args = (lake.root, "--raw", tidy_dir)
    assert (
        run(
            "build",
            *common_args,
            "--lookup",
            f"{tidy_dir}/category_translation.parquet",
        )
        == 0
    )
    update = (1, "2018-04-01", "o3", "unlisted", "shipped", "2018-03-05")
    pq.write_table(
        marketplaces.arrow_table("order_updates", [update]),
        tmp_path / "updates.parquet",
    )
    assert run("update", tmp_path / "updates.parquet", *common_args) == 0
    assert (
        spark.newSession()
        .table("silver.slv_orders_enriched")
        .where("customer_id = 'unlisted'")
        .count()
        == 1
    )
    assert run("check", *common_args) == cli.CHECKS_FAILED
    failed_df = lake.reports.read("quality_report").where("NOT passed")
    assert failed_df.select("column_name").collect() == [("customer_key",)]


def test_query_runs_by_name(spark, tidy_dir, capsys):
    assert run("query", "monthly_on_time_rate", tidy_dir) == 0
    assert "50.00" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query", "no_such_query", tidy_dir)


def test_ingest_loads_export_in_records_format(spark, awkward_dir, lake):
    assert run("ingest", awkward_dir, lake.root, "--records") == 0
    assert len(lake.raw.tables()) == 9
    assert_matches_spec(
        lake.raw.read("raw_order_items"), "loaded_order_items", awkward_dir
    )


def test_stream_updates_live_table_and_rejects_invalid_source_dir(
    spark, tidy_dir, tmp_path, lake
):
    assert run("stream", "stream_seller_tiers", tidy_dir, lake.root) == 0
    assert lake.live.read("seller_tiers").count() == 2
    with pytest.raises(FileNotFoundError):
        run("stream", "stream_seller_tiers", tmp_path, lake.root)
