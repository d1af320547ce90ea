"""Find near-duplicate documents by LSH banding of ProbMinHash signatures, then verify candidates on their text.

Candidate pairs are never materialized as rows. Each LSH bucket is keyed by its lowest document id, the *leader*, and
all buckets with the same leader form a *candidate group*, so every candidate pair shares a group. A task verifies one
group and emits at most one link per document. Exact duplicates are linked by fingerprint and skip the later stages.

An *oversized* group, one too large for a single task, is first verified in blocks with the leader replicated to each,
which connects large clusters of near duplicates in linear time. The remainder is resolved exactly: the group's
documents are regrouped by their rarest shingles (prefix filtering), which separates those that merely share a passage,
and documents outside their new group's largest component are compared with the whole group in tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.llm.probminhash import Bags
from marketmill.llm.runtime import (
    Batches,
    Columns,
    broadcast_if_small,
    map_batches,
    map_groups,
    rebatch_by_bytes,
    materialize,
    whole_text,
)
from marketmill.llm.tiles import TILE_KEY, replicate_to_tiles
from marketmill.llm.words import counts_to_offsets
from marketmill.operators.components import connected_components
from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.joins import splittable_join

_LINK_SCHEMA = "doc_id long, linked long"
_BATCH_BYTES = 2**19

# Lets a similarity exactly at the threshold pass despite floating-point rounding.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and blocking parameters for near-duplicate detection.

    With the default bands, the false negative rate at a similarity of exactly 0.8 is three in a million. A block holds
    about `block_bytes` of text, with each document counted as at least `block_bytes / block_documents` bytes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5
    block_bytes: int = 2**21
    block_documents: int = 512

    def load(self, text_col: str) -> Column:
        """Return the fraction of a block's capacity that each text uses."""
        return F.least(
            F.greatest(
                F.octet_length(text_col) / self.block_bytes,
                F.lit(1 / self.block_documents),
            ),
            F.lit(1),
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `group_id` (the lowest id in its connected component of near duplicates) and `kept` per row.

    Two texts are near duplicates if the probability Jaccard similarity of their frequency-weighted shingles is at least
    the threshold. Null, empty and blank texts are duplicates of one another. Rows that share an id count as one
    document, and a row with a null id has no group and is kept. Other columns are ignored, and empty input yields no
    rows.
    """
    doc_ids = docs.select(F.col("doc_id").cast("long"))
    duplicates = _find_duplicates(
        docs, _compute_signatures(docs, config), config
    ).withColumnRenamed("node", "doc_id")
    return splittable_join(doc_ids, duplicates, "doc_id").select(
        "doc_id",
        *alias_columns(
            group_id=F.coalesce("root", "doc_id"), kept=F.col("root").isNull()
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per group from `find_near_duplicate_groups`, plus all rows with a null id."""
    signatures = _compute_signatures(docs, config)
    dropped_ids = broadcast_if_small(
        _find_duplicates(docs, signatures, config).select(F.col("node").alias("doc_id"))
    )
    deduped = docs.join(dropped_ids, "doc_id", "anti")

    id_counts = summarize(signatures, "doc_id", rows=F.count("*"))
    repeated_ids = materialize(
        id_counts.where(F.col("rows") > 1).select("doc_id"), "repeated-ids"
    )
    if not repeated_ids.isEmpty():
        row_struct = F.struct(
            *[deduped[position] for position in range(len(deduped.columns))]
        )
        unique_rows = summarize(
            deduped.join(repeated_ids, "doc_id", "semi"),
            "doc_id",
            row=F.min_by(row_struct, whole_text()),
        )
        deduped = deduped.join(repeated_ids, "doc_id", "anti").union(
            unique_rows.select("row.*")
        )
    return deduped.select(*[f"`{name}`" for name in docs.columns])


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), whole_text().alias("text")
    )


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            bags = Bags.of(batch["text"], config.shingle_words)
            signatures = bags.signatures(config.bands * config.band_registers)
            yield [
                batch["doc_id"],
                bags.fingerprints(),
                [signature.tobytes() for signature in signatures],
            ]

    return materialize(
        map_batches(
            _select_texts(docs),
            hash_batches,
            "doc_id long, fingerprint binary, signature binary",
        ),
        "sketches",
    )


def _find_duplicates(
    docs: DataFrame, signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each non-root document as `node`, with the `root` of its duplicate group."""
    canonical_docs = summarize(
        signatures,
        "fingerprint",
        linked=F.min("doc_id"),
        signature=F.first("signature"),
    )
    exact_links = splittable_join(
        signatures, canonical_docs.drop("signature"), "fingerprint", "inner"
    ).select("doc_id", "linked")

    band_bytes = 2 * config.band_registers
    band_starts = range(1, config.bands * band_bytes, band_bytes)
    band_hashes = [
        F.xxhash64(F.lit(start), F.substring("signature", start, band_bytes))
        for start in band_starts
    ]
    buckets = canonical_docs.select(
        *alias_columns(doc_id=F.col("linked"), bucket=F.explode(F.array(*band_hashes)))
    )
    members = materialize(_build_candidate_groups(buckets), "neighborhoods")
    candidates = _select_texts(docs).join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "semi"
    )
    texts = materialize(
        candidates.distinct().withColumn("load", config.load("text")), "candidates"
    )

    group_sizes = summarize(
        members.join(texts, "doc_id"), "leader", blocks=F.ceil(F.sum("load"))
    )
    oversized_groups = materialize(group_sizes.where(F.col("blocks") > 1), "crowds")
    links = materialize(
        _link_blocks(
            splittable_join(members, oversized_groups, "leader"), texts, config
        ),
        "links",
    )
    if not oversized_groups.isEmpty():
        oversized_group_members = (
            splittable_join(members, oversized_groups, "leader", "semi")
            .select("doc_id")
            .distinct()
        )
        oversized_group_texts = materialize(
            texts.join(broadcast_if_small(oversized_group_members), "doc_id", "semi"),
            "crowded",
        )
        links = links.union(_link_across_blocks(oversized_group_texts, links, config))
    return connected_components(links.union(exact_links), "doc_id", "linked")


def _build_candidate_groups(buckets: DataFrame) -> DataFrame:
    leaders = summarize(
        buckets, "bucket", leader=F.min("doc_id"), size=F.count("*")
    ).where(F.col("size") > 1)
    return (
        splittable_join(buckets, leaders, "bucket", "inner")
        .select("leader", "doc_id")
        .distinct()
    )


def _link_blocks(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    num_blocks = F.coalesce("blocks", F.lit(1))
    hashed_block = F.array(F.pmod(F.xxhash64("leader", "doc_id"), num_blocks))
    block = F.explode(
        F.when(
            F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), num_blocks - 1)
        ).otherwise(hashed_block)
    )
    blocked_docs = members.join(texts, "doc_id").select(
        "leader", "doc_id", "text", *alias_columns(block=block, root=F.col("doc_id"))
    )
    return map_groups(
        blocked_docs,
        ["leader", "block"],
        lambda tile: _link_tile(tile, config),
        _LINK_SCHEMA,
    )


def _link_across_blocks(
    texts: DataFrame, links: DataFrame, config: SimilarityConfig
) -> DataFrame:
    known_components = connected_components(
        links.join(texts, "doc_id", "semi"), "doc_id", "linked"
    )
    members = _build_candidate_groups(
        materialize(_prefix_filter_buckets(texts, config), "rare-shingles")
    )
    members = members.join(texts, "doc_id").join(
        known_components, F.col("doc_id") == F.col("node"), "left"
    )
    members = materialize(
        members.select(
            "leader", "doc_id", "load", F.coalesce("root", "doc_id").alias("root")
        ),
        "members",
    )

    component_loads = summarize(members, "leader", "root", load=F.sum("load"))
    largest_component = F.max(F.struct("load", "root"))
    group_stats = summarize(
        component_loads,
        "leader",
        largest=largest_component,
        total=F.sum("load"),
        components=F.count("*"),
    )
    unresolved = splittable_join(
        members, group_stats.where(F.col("components") > 1), "leader", "inner"
    )

    num_largest_blocks = F.ceil("largest.load")
    num_other_blocks = F.ceil(F.col("total") - F.col("largest.load"))
    in_largest = F.col("root") == F.col("largest.root")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(
        in_largest, num_other_blocks + F.pmod(doc_hash, num_largest_blocks)
    ).otherwise(F.pmod(doc_hash, num_other_blocks))
    blocked_docs = unresolved.join(texts.select("doc_id", "text"), "doc_id").withColumn(
        "block", block
    )
    tiles = replicate_to_tiles(
        blocked_docs, num_other_blocks + num_largest_blocks, num_other_blocks
    ).select("leader", *TILE_KEY, "root", "text")
    return map_groups(
        tiles,
        ["leader", *TILE_KEY],
        lambda tile: _link_tile(tile, config),
        _LINK_SCHEMA,
    )


def _prefix_filter_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Bucket each document by its rarest shingles, until their total weight exceeds what a near duplicate can lack.

    The rarest shingle shared by two near duplicates is therefore a bucket of both. Each shingle is counted and joined
    as one row per batch, regardless of how many texts in the batch contain it.
    """

    def build_inverted_index(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            bags = Bags.of(batch["text"], config.shingle_words)
            order = np.argsort(bags.shingles.values)
            shingles, doc_freqs = np.unique(bags.shingles.values, return_counts=True)
            postings = batch.select(["doc_id", "version"]).take(
                bags.shingles.rows[order]
            )
            postings = postings.append_column(
                "share", pa.array(bags.shares.values[order])
            ).to_struct_array()
            yield [
                shingles.view(np.int64),
                pa.ListArray.from_arrays(counts_to_offsets(doc_freqs), postings),
            ]

    versioned_texts = texts.select("doc_id", F.hash("text").alias("version"), "text")
    inverted_index = map_batches(
        versioned_texts,
        build_inverted_index,
        "bucket long, uses array<struct<doc_id long, version int, share double>>",
    )
    shared_buckets = summarize(
        inverted_index, "bucket", holders=F.sum(F.size("uses"))
    ).where(F.col("holders") > 1)
    shingles = splittable_join(
        inverted_index, shared_buckets, "bucket", "inner"
    ).select("bucket", "holders", F.inline("uses"))
    cumulative_share = F.sum("share").over(
        Window.partitionBy("doc_id", "version").orderBy(F.desc("holders"), "bucket")
    )
    prefix_shingles = shingles.withColumn("reach", cumulative_share).where(
        F.col("reach") >= config.threshold - 2 * _TOLERANCE
    )
    return prefix_shingles.select("doc_id", "bucket")


def _link_tile(tile: pa.Table, config: SimilarityConfig) -> Columns:
    """Return links that connect the `root`s of the tile's near duplicates, skipping pairs already connected."""
    bags = Bags.of(tile["text"].combine_chunks(), config.shingle_words)
    min_similarity = config.threshold - _TOLERANCE
    candidates, upper_bounds = bags.ceilings(min_similarity)
    roots = tile["root"].to_numpy()[candidates]
    labels = roots.copy()
    for i in range(1, len(candidates)):
        for j in np.flatnonzero(
            (upper_bounds[i, :i] >= min_similarity) & (labels[:i] != labels[i])
        ):
            if (
                labels[i] != labels[j]
                and bags.similarity(candidates[i], candidates[j]) >= min_similarity
            ):
                labels[labels == max(labels[i], labels[j])] = min(labels[i], labels[j])
    return [roots[roots != labels], labels[roots != labels]]
