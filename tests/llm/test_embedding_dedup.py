import math

import numpy as np
import pyarrow as pa

from marketmill.llm.embedding_dedup import PivotIndexConfig, find_embedding_duplicates
from tests.llm.corpora import brute_force_components, table


def make_embeddings(spark, rows, dtype=pa.float64()):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(dtype))


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def random_unit_vectors(count, rng):
    vectors = rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base = random_unit_vectors(3000, rng)
    vectors = np.vstack(
        [
            base,
            7 * make_vectors_at_cosine(base[:1500], 0.9501, rng),
            make_vectors_at_cosine(base[1500:], 0.9499, rng),
        ]
    )
    result = sorted(
        find_embedding_duplicates(
            make_embeddings(spark, enumerate(vectors.tolist()), pa.float32())
        ).collect()
    )
    assert (
        sum(row.component_id == row.vec_id - 3000 for row in result[3000:4500])
        >= 0.99 * 1500
    )
    assert all(
        row.kept and not row.n_links for row in result[1500:3000] + result[4500:]
    )


def test_counts_links_once_for_duplicates_chains_and_cluster_spanning_blocks(spark):
    rng = np.random.default_rng(2)
    base = random_unit_vectors(200, rng)
    chain = [base[:1]]
    for _ in range(9):
        chain.append(make_vectors_at_cosine(chain[-1], 0.965, rng))
    cluster = np.vstack(
        [
            make_vectors_at_cosine(base[[1] * 100], cosine, rng)
            for cosine in (0.999, 0.989, 0.975, 0.955)
        ]
    )
    vectors = np.vstack([base, *chain, cluster, cluster[[0] * 90]])
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    components = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    result = find_embedding_duplicates(
        make_embeddings(spark, enumerate(vectors.tolist())),
        index=PivotIndexConfig(block_vectors=40),
    )
    expected = [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(vectors))
    ]
    assert sorted(map(tuple, result.collect())) == expected


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    vectors = make_vectors_at_cosine(
        random_unit_vectors(1, rng)[[0] * 60_000], 0.995, rng
    )
    df = spark.createDataFrame(
        pa.table(
            {"vec_id": range(len(vectors)), "embedding": list(vectors.astype("f4"))}
        )
    )
    assert find_embedding_duplicates(df).groupBy(
        "n_links", "component_id"
    ).count().collect() == [(59_999, 0, 60_000)]


def test_invalid_vectors_have_no_links(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3.0, 4.0, 0.0]),
        (None, [3.0, 4.0]),
    ]
    result = sorted(
        map(
            tuple,
            find_embedding_duplicates(
                make_embeddings(spark, [*enumerate(invalid), *valid])
            ).collect(),
        )
    )
    assert result == [
        *[(i, 0, i, True) for i in range(12)],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]


def test_handles_empty_input(spark):
    result = find_embedding_duplicates(make_embeddings(spark, []))
    assert result.collect() == [] and [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
