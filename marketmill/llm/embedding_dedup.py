"""Near-duplicate detection for embeddings using a pivot-permutation index.

See Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files" (2008), and Tellez et al.,
"Succinct Nearest Neighbor Search" (2011). Similar vectors rank a set of reference points, or pivots, in a similar
order. Each vector's signature is its nearest pivots, and it is added to the posting lists of the closest few. Two
vectors in the same list are candidates if their signatures share enough pivots, and are linked if their cosine
similarity meets the threshold.

Exact duplicates are indexed once. Vectors within half the threshold angle of a pivot form a *clique*: by the triangle
inequality they are all linked, so large groups of near-duplicates are counted without pairwise comparison. Long posting
lists are split into tiles, and each tile returns a link count and one link per vector instead of every pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    build_hash_sample_filter,
    materialize,
)
from marketmill.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    find_component_roots,
    split_tile_blocks,
)
from marketmill.llm.words import concat_ranges
from marketmill.operators.components import connected_components
from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.joins import splittable_join

_SCORE_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class PivotIndexConfig:
    """Pivot index settings. Pivots come from a sample whose size grows with the square root of the vector count.

    `max_pivot_values` caps the total number of vector elements in the sample, and therefore the broadcast size.
    """

    described: int = 16
    posted: int = 8
    min_shared: int = 4
    max_pivot_values: int = 2**22
    block_vectors: int = 1024


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Return each `vec_id` with `n_links`, the lowest id in its connected component, and a `kept` flag for that id.

    Every link has a cosine similarity of at least `threshold` in double precision, but the index is approximate and may
    miss a few pairs. An `embedding` that is null, empty or all zeros, or contains a null or non-finite value, is never
    linked, nor are embeddings of different lengths. Rows are deduplicated by id, keeping the usable vector that sorts
    first, and rows with a null id are dropped. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprinted = materialize(_with_fingerprint(vectors), "vectors")
    valid_vectors = fingerprinted.where(F.col("embedding").isNotNull())
    distinct_vectors = summarize(
        valid_vectors,
        "fingerprint",
        node=F.min("vec_id"),
        copies=F.count("*"),
        embedding=F.first("embedding"),
    )
    indexed_vectors = materialize(
        _assign_pivots(
            distinct_vectors,
            _choose_pivots(valid_vectors, threshold, index),
            threshold,
            index,
        ),
        "permutations",
    )
    links = materialize(
        _link_across_cliques(indexed_vectors, threshold, index).union(
            _link_within_cliques(indexed_vectors)
        ),
        "links",
    )

    link_counts = summarize(links, "node", links=F.sum("links"))
    nodes = indexed_vectors.select("fingerprint", "node", "copies").join(
        link_counts, "node", "left"
    )
    nodes = nodes.join(connected_components(links, "node", "linked"), "node", "left")
    component_id = F.coalesce("root", "node", "vec_id")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return splittable_join(
        fingerprinted.select("vec_id", "fingerprint"), nodes, "fingerprint"
    ).select(
        "vec_id",
        *alias_columns(
            n_links=n_links,
            component_id=component_id,
            kept=F.col("vec_id") == component_id,
        ),
    )


def _with_fingerprint(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_embedding = F.when(
        is_finite & F.exists("embedding", lambda value: value != 0), F.col("embedding")
    )
    vectors_with_id = vectors.where(F.col("vec_id").isNotNull())
    deduplicated = summarize(
        vectors_with_id,
        F.col("vec_id").cast("long").alias("vec_id"),
        embedding=F.min(valid_embedding),
    )
    # Salt invalid embeddings with their id, so they don't all share one fingerprint and skew the join.
    hash_inputs = [
        "embedding",
        F.when(F.col("embedding").isNull(), F.col("vec_id").cast("string")),
    ]
    return deduplicated.withColumn(
        "fingerprint",
        F.array(*[F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)]),
    )


def _normalize_embeddings(embeddings: pa.Array, dim: int | None = None) -> np.ndarray:
    """Return the L2-normalized embeddings as matrix rows, zero-padded or truncated to a common dimension."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), dim or 1)))
    matrix[np.repeat(np.arange(len(lengths)), lengths), concat_ranges(0, lengths)] = (
        embeddings.flatten().to_numpy()
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]


def _choose_pivots(
    valid_vectors: DataFrame, threshold: float, index: PivotIndexConfig
) -> np.ndarray:
    """Sample pivots at least twice the threshold angle apart, since noise would dominate the ranking of closer ones.

    Each pivot is then moved to the centroid of the sampled vectors that meet the similarity threshold with it.
    """
    num_vectors, dim = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    sample_size = min(
        index.posted * math.isqrt(num_vectors), index.max_pivot_values // (dim or 1)
    )
    in_sample, _ = build_hash_sample_filter(
        valid_vectors, "vec_id", max(sample_size, 1)
    )
    sample = (
        valid_vectors.where(in_sample)
        .select("vec_id", "embedding")
        .toArrow()
        .sort_by("vec_id")
    )
    candidates = _normalize_embeddings(sample["embedding"].combine_chunks()).astype(
        np.float32
    )

    max_cosine = 2 * threshold**2 - 1
    pivots = candidates[:0]
    blocks = [
        candidates[start : start + 256] for start in range(0, len(candidates), 256)
    ]
    for block in blocks:
        block = block[(block @ pivots.T).max(axis=1, initial=-2) < max_cosine]
        too_close = block @ block.T >= max_cosine
        is_selected = np.zeros(len(block), bool)
        for i in range(len(block)):
            is_selected[i] = not too_close[i, is_selected].any()
        pivots = np.vstack([pivots, block[is_selected]])
    centroids = pivots.astype(float)
    for block in blocks:
        pivot_idx, vector_idx = np.nonzero(pivots @ block.T >= threshold)
        np.add.at(centroids, pivot_idx, block[vector_idx])
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def _assign_pivots(
    vectors: DataFrame, pivots: np.ndarray, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Add each vector's `nearest` pivots, closest first, and its `clique` pivot (-1 if it is in no clique)."""
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    num_nearest = min(index.described, len(pivots))
    batch_size = max(_SCORE_BATCH_SIZE // max(len(pivots), 1), 1)
    dim = pivots.shape[1]
    clique_threshold = math.sqrt((1 + threshold) / 2) + 1e-9

    def compute_signatures(batches: Batches) -> Iterator[Columns]:
        for chunk in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            cosines = (
                _normalize_embeddings(chunk["embedding"], dim)
                @ broadcast_pivots.value.T
            )
            nearest = np.argpartition(cosines, -num_nearest, axis=1)[
                :, -num_nearest:
            ].astype(np.int32)
            nearest = np.take_along_axis(
                nearest, np.argsort(-np.take_along_axis(cosines, nearest, 1), axis=1), 1
            )
            in_clique = (cosines.max(axis=1) >= clique_threshold) & (
                chunk["embedding"].value_lengths().to_numpy() == dim
            )
            yield [
                *chunk.columns,
                list(nearest),
                np.where(in_clique, nearest[:, 0], -1),
            ]

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in vectors.dtypes)
    return map_batches(
        vectors, compute_signatures, f"{input_schema}, nearest array<int>, clique int"
    )


def _link_within_cliques(indexed_vectors: DataFrame) -> DataFrame:
    members = indexed_vectors.where(F.col("clique") >= 0)
    # Safe to broadcast: like the posting list stats below, this table has at most one row per pivot.
    cliques = F.broadcast(
        summarize(members, "clique", size=F.sum("copies"), linked=F.min("node"))
    )
    return members.join(cliques, "clique").select(
        "node", (F.col("size") - F.col("copies")).alias("links"), "linked"
    )


def _link_across_cliques(
    indexed_vectors: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Find links between vectors that share no clique, skipping block pairs within a posting list's largest clique."""
    postings = indexed_vectors.drop("fingerprint").withColumn(
        "pivot", F.explode(F.slice("nearest", 1, index.posted))
    )
    clique_size = F.when(F.col("clique") >= 0, F.col("count")).otherwise(0)
    largest_clique = F.max(
        F.struct(*alias_columns(size=clique_size, id=F.col("clique")))
    )
    posting_stats = summarize(
        postings.groupBy("pivot", "clique").count(),
        "pivot",
        closed_clique=F.when(largest_clique["size"] > 0, largest_clique["id"]),
        closed=F.ceil(largest_clique["size"] / index.block_vectors),
        open=F.ceil((F.sum("count") - largest_clique["size"]) / index.block_vectors),
    )
    in_largest_clique = F.col("clique") == F.col("closed_clique")
    node_hash = F.xxhash64("node")
    block_id = F.when(
        in_largest_clique, F.col("open") + F.pmod(node_hash, "closed")
    ).otherwise(F.pmod(node_hash, "open"))
    blocked_postings = postings.join(
        F.broadcast(posting_stats.where(F.col("open") > 0)), "pivot"
    ).withColumn("block", block_id)
    tiles = replicate_to_tiles(
        blocked_postings, F.col("open") + F.col("closed"), F.col("open")
    )
    schema = "node long, links long, linked long"
    return map_groups(
        tiles,
        ["pivot", *TILE_KEY],
        lambda tile: _link_tile(tile, threshold, index),
        schema,
    )


def _link_tile(tile: pa.Table, threshold: float, index: PivotIndexConfig) -> Columns:
    left, right = split_tile_blocks(tile)
    nearest = (
        tile["nearest"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    is_candidate = _count_shared_pivots(nearest[left], nearest[right]) >= min(
        index.min_shared, nearest.shape[1]
    )
    # Deduplicate pairs that share several posting lists by comparing them only under the lowest pivot id.
    posting_pivots = nearest[:, : index.posted]
    is_candidate &= (
        _count_shared_pivots(
            np.where(posting_pivots < tile["pivot"][0].as_py(), posting_pivots, -1)[
                left
            ],
            posting_pivots[right],
        )
        == 0
    )
    clique = tile["clique"].to_numpy()
    is_candidate &= (clique[left, None] != clique[right]) | (clique[right] < 0)
    src, dst = np.nonzero(
        np.triu(is_candidate, 1) if np.array_equal(left, right) else is_candidate
    )
    if not len(src):
        return []

    embeddings = tile["embedding"].combine_chunks()
    unit_vectors = _normalize_embeddings(embeddings)
    lengths = embeddings.value_lengths().to_numpy()
    if len(src) * unit_vectors.shape[1] < is_candidate.size:
        cosines = np.einsum(
            "ij,ij->i", unit_vectors[left[src]], unit_vectors[right[dst]]
        )
    else:
        cosines = (unit_vectors[left] @ unit_vectors[right].T)[src, dst]
    is_link = (cosines >= threshold) & (lengths[left[src]] == lengths[right[dst]])
    src, dst = left[src[is_link]], right[dst[is_link]]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(
        link_counts, np.concatenate([src, dst]), copies[np.concatenate([dst, src])]
    )
    return [
        column[link_counts > 0]
        for column in (
            nodes,
            link_counts,
            nodes[find_component_roots(len(tile), src, dst)],
        )
    ]


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right signatures, using an inverted index of the right side."""
    pivots, pivot_idx = np.unique(np.vstack([left, right]), return_inverse=True)
    inverted_index = np.zeros((len(pivots), len(right)), np.uint8)
    inverted_index[pivot_idx[len(left) :], np.arange(len(right))[:, None]] = 1
    return sum(inverted_index[column] for column in pivot_idx[: len(left)].T)
