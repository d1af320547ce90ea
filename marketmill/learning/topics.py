"""Topic modeling for short texts: a mixture of unigrams fitted with hard EM, which assigns each text to one topic.

Words are hashed to a fixed number of terms, so no word is dropped and the model size is independent of the data. Spark
only sums integers and there is no random sampling, so the topics are deterministic regardless of partitioning.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 2**16
MAX_ITERATIONS = 8

# Number of most frequent terms considered as seeds. Each topic is initialized from the texts containing one seed term.
NUM_SEED_TERMS = 48

# Number of top terms compared per topic. Two topics are merged if they share at least half of them.
NUM_TOP_TERMS = 8


def hash_word(word: Column) -> Column:
    """Hash a word to its term index."""
    return F.pmod(F.hash(word), F.lit(NUM_FEATURES))


def fit_topics(texts: DataFrame, max_topics: int) -> Column:
    """Fit up to `max_topics` topics to rows of distinct `terms` and return a column that predicts each row's topic."""
    counts = _init_centroids(texts, 2 * max_topics)
    if not len(counts):
        return F.lit(None).cast("int")
    for _ in range(MAX_ITERATIONS):
        previous_counts = counts
        counts = _merge_similar_topics(
            _count_terms(texts, F.array(_predict_topic(counts)), len(counts)),
            max_topics,
        )
        if np.array_equal(previous_counts, counts):
            break
    return _predict_topic(counts)


def _count_terms(texts: DataFrame, groups: Column, num_groups: int) -> np.ndarray:
    """Return each term's document frequency per group. A text may belong to several groups."""
    pairs = texts.withColumn("group", F.explode_outer(groups)).select(
        "group", F.explode("terms").alias("term")
    )
    pair_counts = pairs.groupBy("group", "term").count().toArrow().drop_null()
    counts = np.zeros((num_groups, NUM_FEATURES), np.int64)
    counts[pair_counts["group"].to_numpy(), pair_counts["term"].to_numpy()] = (
        pair_counts["count"].to_numpy()
    )
    return counts


def _init_centroids(texts: DataFrame, num_centroids: int) -> np.ndarray:
    """Initialize centroids from the co-occurrence counts of frequent terms, greedily selecting dissimilar ones."""
    frequencies = _count_terms(texts, F.lit([0]), 1)[0]
    seed_terms = _get_top_terms(frequencies, NUM_SEED_TERMS)
    if not seed_terms:
        return np.zeros((0, NUM_FEATURES))
    seed_array = F.lit(seed_terms)
    seed_indices = F.transform(
        F.array_intersect("terms", seed_array),
        lambda term: F.array_position(seed_array, term) - 1,
    )
    cooccurrences = _count_terms(texts, seed_indices, len(seed_terms))
    similarity = _cosine_similarity_matrix(cooccurrences)
    selected = [0]
    while len(selected) < min(num_centroids, len(seed_terms)):
        selected.append(
            int(
                np.argmax(
                    frequencies[seed_terms]
                    * (1 - similarity[selected].max(axis=0)) ** 2
                )
            )
        )
    return cooccurrences[selected]


def _merge_similar_topics(counts: np.ndarray, max_topics: int) -> np.ndarray:
    """Merge near-duplicate topics, then the most similar until at most `max_topics` remain. Sort largest first."""
    counts = counts[counts.any(axis=1)]
    top_terms = [set(_get_top_terms(topic, NUM_TOP_TERMS)) for topic in counts]
    similarity = _cosine_similarity_matrix(counts)

    def score_pair(pair: tuple[int, int]) -> tuple[bool, float]:
        left, right = (top_terms[topic] for topic in pair)
        return 2 * len(left & right) >= min(len(left), len(right)), similarity[pair]

    closest_pair = max(
        combinations(range(len(counts)), 2), key=score_pair, default=None
    )
    if closest_pair and (score_pair(closest_pair)[0] or len(counts) > max_topics):
        return _merge_similar_topics(
            np.vstack(
                [
                    counts[list(closest_pair)].sum(axis=0),
                    np.delete(counts, closest_pair, axis=0),
                ]
            ),
            max_topics,
        )
    return counts[np.argsort(-counts.sum(axis=1), kind="stable")]


def _get_top_terms(counts: np.ndarray, top_n: int) -> list[int]:
    return [
        int(term) for term in np.argsort(-counts, kind="stable")[:top_n] if counts[term]
    ]


def _cosine_similarity_matrix(counts: np.ndarray) -> np.ndarray:
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def _predict_topic(counts: np.ndarray) -> Column:
    smoothed = counts + 0.1 * counts.any(axis=0) + 1e-9
    log_likelihoods = (
        np.rint(1000 * np.log(smoothed / smoothed.sum(axis=1, keepdims=True)))
        .astype(np.int32)
        .T
    )

    def predict_batch(terms: pa.Array) -> pa.Array:
        lengths = terms.value_lengths().to_numpy()
        scores = np.add.reduceat(
            log_likelihoods[terms.flatten().to_numpy()],
            lengths.cumsum() - lengths,
            dtype=int,
        )
        return pa.array(scores.argmax(axis=1), pa.int32())

    return F.arrow_udf(predict_batch, "int")("terms")
