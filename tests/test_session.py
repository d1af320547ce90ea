from types import SimpleNamespace

import pytest

from marketmill import session
from marketmill.sources.csv_files import read_records
from marketmill.warehouse.models import Warehouse


def stub_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    """Return a minimal cluster session stub for resolving the checkpoint directory."""
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_work_dirs_are_unique_and_under_configured_checkpoint_dir(spark):
    assert (
        session.get_checkpoint_dir(
            stub_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared/"
    )
    first, second = (session.create_work_dir(spark, "lake") for _ in range(2))
    assert (
        first.startswith(f"{session.get_checkpoint_dir(spark)}/lake-")
        and first != second
    )


def test_building_plan_does_not_modify_session_conf(spark, tidy_dir, tmp_path):
    (tmp_path / "pairs.csv").write_text("a,b")
    caller_session = spark.newSession()
    original_conf = caller_session.conf.getAll
    assert Warehouse.over(caller_session, tidy_dir).fact.columns and read_records(
        caller_session, str(tmp_path / "pairs.csv")
    )
    assert caller_session.conf.getAll == original_conf


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(stub_cluster_session({}))


def test_defaults_do_not_override_user_settings(spark, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "7"})
    session.set_defaults(spark, {"spark.sql.files.maxRecordsPerFile": "9"})
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "7"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
