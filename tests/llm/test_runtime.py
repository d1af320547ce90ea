import pytest

from marketmill.llm import runtime


@pytest.mark.parametrize(
    "step",
    [
        lambda df: runtime.materialize(df, "ids"),
        lambda df: runtime.build_hash_sample_filter(df, "id", 2),
    ],
)
def test_step_releases_unused_jvm_memory(spark, monkeypatch, step):
    release_results = []
    original_release = runtime.release_session_memory
    monkeypatch.setattr(
        runtime,
        "release_session_memory",
        lambda session: release_results.append(original_release(session)),
    )
    step(spark.range(3))
    assert release_results == [True]
