"""Tests that every query expressible in SQL matches its DuckDB specification in columns, types and rows.

Each query receives only its required tables, including when a hot order key forces salted shuffle joins.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from marketmill import specifications
from marketmill.cli import QUERIES
from tests.comparison import assert_matches_spec, assert_same_rows
from tests.needed_tables import REQUIRED_TABLES

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def stage_required_tables(name: str, data_dir: str, staging_dir: Path) -> str:
    if name not in REQUIRED_TABLES:
        return data_dir
    for table_path in Path(data_dir).iterdir():
        if table_path.stem.removeprefix("raw_") in REQUIRED_TABLES[name]:
            (staging_dir / table_path.name).symlink_to(table_path)
    return str(staging_dir)


def verify(spark, name: str, data_dir: str, staging_dir: Path) -> None:
    result = QUERIES[name](spark, stage_required_tables(name, data_dir, staging_dir))
    assert_matches_spec(result, name, data_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="class", params=["awkward_dir", "empty_dir", "random_dir"])
def verifications(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Verify the selected queries concurrently, since a single query leaves most cores idle on small tables."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    }
    if request.param == "random_dir":
        # Disable auto-broadcast so joins are shuffled and salted, as they are for large tables.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(verify, spark, name, data_dir, tmp_path_factory.mktemp(name))
        for name in sorted(selected)
    }
    pool.shutdown(cancel_futures=True)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []


def test_statements_are_composed_in_dependency_order():
    statements = {
        "top": "FROM middle JOIN base",
        "middle": "FROM base",
        "base": "FROM raw_orders",
        "other": "FROM base",
    }
    composed = specifications.compose_statement("top", statements)
    assert (
        composed.index("base AS")
        < composed.index("middle AS")
        < composed.index("top AS")
    )
    assert "other" not in composed


@pytest.mark.parametrize(
    "other",
    [[], [("a", 1.0)] * 2, [("a", 1.0001)], [("a", None)], [("A", 1.0)], [("a",)]],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
