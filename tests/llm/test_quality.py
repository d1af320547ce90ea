from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from marketmill.llm import quality
from marketmill.llm.quality import (
    Subwords,
    TrainingConfig,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    get_executed_plan,
    prose,
    table,
    with_edge_case_rows,
    words,
)

SMALL_TRAINING_CONFIG = TrainingConfig(
    rows=2**15, max_documents=240, shard_documents=120, steps=4000
)

# Generators for deliberately low-quality test text.
JUNK_GENERATORS = (
    lambda seed: " ".join(f"{word.upper()}!!" for word in words(80, seed)),
    lambda seed: " | ".join(words(80, seed)),
    lambda seed: " ".join(words(1, seed) * 80),
)


def make_labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_scoring_and_training_average_same_embedding_rows():
    subwords = Subwords(
        pa.array(["a a é😀b", "", prose(50, 1), " x "]), SMALL_TRAINING_CONFIG
    )
    values = np.random.default_rng(0).normal(size=SMALL_TRAINING_CONFIG.rows)
    assert subwords.averages(values) == pytest.approx(
        [values[indices] @ weights for indices, weights in subwords.bags()]
    )


def test_held_out_accuracy_and_partitioning_independence(spark, configure):
    texts = [
        prose(20 + i % 90, i) if i % 4 else JUNK_GENERATORS[i % 3](i)
        for i in range(600)
    ]
    rows = with_edge_case_rows([*texts, prose(200_000, "long")])
    labels = make_labels(
        spark,
        [
            *[(i, int(i % 4 > 0)) for i in range(300)],
            (1, 1),
            (9000, 1),
            (301, None),
            (None, 0),
        ],
    )
    docs = make_documents(spark, rows)
    model = train_quality_model(docs, labels, SMALL_TRAINING_CONFIG)
    scored_df = score_quality(docs, model)
    scores = scored_df.collect()

    assert (
        model.examples == SMALL_TRAINING_CONFIG.max_documents
        and "Exchange" not in get_executed_plan(scored_df)
    )
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert (
        sum(row.predicted == (row.doc_id % 4 > 0) for row in scores[300:600]) >= 297
        and scores[600].predicted
    )
    assert len({row.score for row in scores if row.doc_id in (9000, 9001, 9002)}) == 1

    filtered_df = filter_by_quality_score(docs, model)
    assert to_multiset(filtered_df.select("doc_id", "score").collect()) == to_multiset(
        (r[0], "extra") for r in scores if r.predicted
    )

    configure({"spark.sql.shuffle.partitions": "5"})
    assert (
        train_quality_model(
            make_documents(spark, rows[::-1], 4), labels, SMALL_TRAINING_CONFIG
        ).embeddings
        == model.embeddings
    ).all()


def test_small_shards_train_on_all_labels_with_and_without_broadcast(
    spark, monkeypatch
):
    config = replace(
        SMALL_TRAINING_CONFIG, max_documents=None, shard_documents=10, steps=2
    )
    texts = [f"only{i} here" for i in range(120)]
    docs = make_documents(
        spark, [*with_edge_case_rows([*texts, "unlabelled text"]), (5, texts[5])]
    )
    labels = make_labels(
        spark, [*[(i, i % 2) for i in range(120)], (1, 0), (777, 1), (None, 1)]
    )
    model = train_quality_model(docs, labels, config)

    bigrams = Subwords(pa.array([*texts, "unlabelled text"]), config).pairs
    is_trained = model.embeddings[bigrams.values[bigrams.offsets[:-1]]].any(axis=1)
    assert model.examples == 120 and is_trained.tolist() == [True] * 120 + [False]
    assert model.embeddings.size == config.rows

    monkeypatch.setattr(quality, "MAX_BROADCAST_KEYS", 0)
    assert (
        train_quality_model(docs, labels, config).embeddings == model.embeddings
    ).all()


def test_keeps_all_documents_without_training_examples(spark):
    docs = make_documents(spark, [(1, "text"), (2, None)])
    model = train_quality_model(
        docs, make_labels(spark, [(3, 0)]), SMALL_TRAINING_CONFIG
    )
    assert [row.score for row in score_quality(docs, model).collect()] == [0.5, 0.5]
    assert (
        filter_by_quality_score(docs, model).count() == 2
        and score_quality(make_documents(spark, []), model).collect() == []
    )
