"""Exact substring deduplication of a corpus using a distributed merge sort of suffixes.

A *window* is a substring of the minimum repeat length. Sorting a suffix for every byte would shuffle hundreds of times
the corpus size, so each window selects a content-defined *anchor* (a minimizer) within itself. Identical windows select
the same anchor, as do most adjacent windows; the windows that share an anchor form a *segment*. Only the suffixes at
anchors are sorted, and since each includes its segment's bytes before the anchor, the result is still exact:

1. Each task sorts its suffixes and emits them as front-coded runs, one per bucket. Suffixes are bucketed by the hash of
   their *core*: the bytes starting at the anchor that all windows of the segment contain.
2. Each bucket's runs are merged with a loser tree, which also gives the longest common prefix (LCP) of all neighbors.
3. Among neighbors with the same core, common prefixes are extended backward. Matches of at least a window are repeats.

A passage that appears in many documents with different contexts would cause skew on a single core. These hot cores are
detected up front, and their segments are split at denser anchors with longer cores, down to one anchor per window.
"""

import math
import struct
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm import spans
from marketmill.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    rebatch_by_bytes,
)
from marketmill.llm.suffix_runs import (
    Entry,
    common_prefix,
    front_code,
    merge_runs,
    read_run,
)
from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.joins import splittable_join

BUCKET_TEXT_BYTES = 20 * 2**20
RUN_SEGMENTS = 100_000

# A core is hot if it has half as many distinct segments as an average bucket, and at least this many.
MIN_HOT_SEGMENTS = 256

_HOT_CORE_SAMPLE_COUNT = 24
_CHUNK_BYTES = 2**16

# Rows are keyed by id and text hash. The hash distinguishes rows with null or duplicate ids.
_ROW_KEY = ["row_id", "text_hash"]
_REPEATS_SCHEMA = "row_id long, text_hash long, start int, end int"
_LOCATION_STRUCT = struct.Struct("<qqi")

Location = tuple[int, int, int]
Repeat = tuple[int, int, int, int]


@dataclass(frozen=True)
class AnchorConfig:
    """Anchor selection settings. Hot cores only affect how work is distributed, never the result."""

    window: int
    hot_cores: frozenset[int] = frozenset()

    @cached_property
    def reaches(self) -> tuple[int, int, int]:
        """Number of candidate anchor positions at the start of a window, for each refinement level."""
        max_reach = max(self.window * 4 // 5, 1)
        return max_reach, math.ceil(max_reach**0.5), 1

    def core_length(self, level: int) -> int:
        return self.window - self.reaches[level] + 1

    def core(self, level: int, anchor: int, segment: bytes) -> int:
        return (
            xxhash.xxh3_64_intdigest(
                segment[anchor : anchor + self.core_length(level)], level
            )
            >> 1
        )

    def segments(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield `(start, anchor, end)` per segment. A window's anchor is its first n-gram with the minimum hash."""
        reach = self.reaches[0]
        gram_bits = 8 * min(8, self.core_length(0))
        for offset in range(0, len(text) - self.window + 1, _CHUNK_BYTES):
            num_grams = (
                min(_CHUNK_BYTES, len(text) - self.window + 1 - offset) + reach - 1
            )
            unaligned = np.ndarray(
                num_grams,
                "<u8",
                text[offset : offset + num_grams + 7] + bytes(7),
                strides=1,
            )
            hashes = (unaligned << np.uint64(64 - gram_bits)) * np.uint64(
                0x9E3779B97F4A7C15
            )
            minimizers = hashes & np.uint64(2**64 - 2**32) | np.arange(
                offset, offset + num_grams, dtype=np.uint64
            )
            covered = 1
            while step := min(covered, reach - covered):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                covered = covered + step
            boundaries = (
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
            ).tolist()
            for first, stop in zip([0, *boundaries], [*boundaries, len(minimizers)]):
                yield offset + first, int(
                    minimizers[first]
                ) % 2**32, offset + stop - 1 + self.window

    def finer(
        self, level: int, anchor: int, length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Split a segment of `length` bytes at the next level, yielding `(start, anchor, end)` per subsegment."""
        reach = self.reaches[level + 1]
        last_window = length - self.window
        for sub_anchor in range(anchor, -1, -reach):
            first = max(0, sub_anchor - reach + 1)
            last = min(sub_anchor, last_window)
            if first <= last:
                yield first, sub_anchor, last + self.window


class _RunBuilder:
    """Buffer of a task's distinct segments. A duplicate segment is marked as a repeat in full and emitted only once."""

    def __init__(self, config: AnchorConfig):
        self.anchoring = config
        self.segments: dict[tuple[int, int, bytes], tuple[int, Location]] = {}
        self.repeats: set[Repeat] = set()

    def add(self, level: int, anchor: int, segment: bytes, location: Location) -> None:
        if seen := self.segments.get((level, anchor, segment)):
            self.repeats.update(
                [
                    (*location, location[2] + len(segment)),
                    (*seen[1], seen[1][2] + len(segment)),
                ]
            )
            return
        core = self.anchoring.core(level, anchor, segment)
        self.segments[level, anchor, segment] = core, location
        if core in self.anchoring.hot_cores:
            for start, sub_anchor, end in self.anchoring.finer(
                level, anchor, len(segment)
            ):
                self.add(
                    level + 1,
                    sub_anchor - start,
                    segment[start:end],
                    (*location[:2], location[2] + start),
                )

    def rows(self, num_buckets: int) -> Iterator[tuple]:
        """Yield one compressed run per bucket, then the known repeats, which just pass through the shuffle."""
        segments_by_bucket = defaultdict(list)
        for key, (core, location) in self.segments.items():
            if core not in self.anchoring.hot_cores:
                segments_by_bucket[core % num_buckets].append((*key, location))
        compressor = zstandard.ZstdCompressor()
        for bucket, bucket_segments in segments_by_bucket.items():
            suffixes = sorted(
                (
                    bytes([level]) + segment[anchor:],
                    _LOCATION_STRUCT.pack(*location) + segment[:anchor],
                )
                for level, anchor, segment, location in bucket_segments
            )
            yield bucket, compressor.compress(
                front_code(suffixes)
            ), None, None, None, None
        for repeat in _merge_repeats(sorted(self.repeats)):
            yield (repeat[0] + repeat[1]) % num_buckets, None, *repeat


def _merge_repeats(repeats: list[Repeat]) -> list[Repeat]:
    merged: list[Repeat] = []
    for repeat in repeats:
        if merged and repeat[:2] == merged[-1][:2] and repeat[2] <= merged[-1][3]:
            merged[-1] = (*merged[-1][:3], max(merged[-1][3], repeat[3]))
        else:
            merged.append(repeat)
    return merged


def _build_runs(batches: Batches, config: AnchorConfig) -> Iterator[_RunBuilder]:
    builder = _RunBuilder(config)
    for batch in rebatch_by_bytes(batches, "text", 16 * _CHUNK_BYTES):
        for row_id, text_hash, text in zip(*batch.to_pydict().values()):
            for start, anchor, end in config.segments(text):
                builder.add(
                    0, anchor - start, text[start:end], (row_id, text_hash, start)
                )
                if len(builder.segments) + len(builder.repeats) // 4 >= RUN_SEGMENTS:
                    yield builder
                    builder.segments.clear()
                    builder.repeats.clear()
    yield builder


def _find_bucket_repeats(bucket: pa.Table, config: AnchorConfig) -> Columns:
    known_repeats = bucket.filter(bucket["run"].is_null()).drop_columns(
        ["bucket", "run"]
    )
    repeats = list(zip(*known_repeats.to_pydict().values()))
    decompressor = zstandard.ZstdDecompressor()
    runs = [
        read_run(decompressor.decompress(run.as_py()))
        for run in bucket["run"].drop_null()
    ]
    core_group: list[Entry] = []
    for lcp, suffix, payload in merge_runs(runs):
        if lcp <= config.core_length(suffix[0]):
            repeats += _find_suffix_repeats(core_group, config.window)
            core_group = []
        core_group.append((lcp - 1, suffix, payload))
    repeats += _find_suffix_repeats(core_group, config.window)
    return list(zip(*_merge_repeats(sorted(repeats))))


def _find_suffix_repeats(suffixes: list[Entry], window: int) -> list[Repeat]:
    """Find matches of at least `window` bytes among sorted suffixes, extending left and right from each anchor.

    Adjacent groups are merged in descending LCP order, and each is kept sorted by its reversed left context (the bytes
    before the anchor). Two suffixes are compared only when they become neighbors in that order, since any suffix
    between them matches both at least as far in either direction. Small-to-large merging takes `O(n log n)`
    comparisons.
    """
    if len(suffixes) < 2:
        return []
    groups = [
        [(payload[_LOCATION_STRUCT.size :][::-1], i)]
        for i, (_, _, payload) in enumerate(suffixes)
    ]
    max_left = [0] * len(suffixes)
    max_right = [0] * len(suffixes)
    for right_len, boundary in sorted(
        ((suffixes[i][0], i) for i in range(1, len(suffixes))), reverse=True
    ):
        prev_group = groups[boundary - 1]
        next_group = groups[boundary]
        smaller, larger = (
            (prev_group, next_group)
            if len(prev_group) < len(next_group)
            else (next_group, prev_group)
        )
        groups[boundary - len(prev_group)] = groups[boundary + len(next_group) - 1] = (
            larger
        )
        for context, i in smaller:
            position = bisect(larger, (context, i))
            for neighbor_context, neighbor in larger[
                max(position - 1, 0) : position + 1
            ]:
                left_len = common_prefix(context, neighbor_context)
                if left_len + right_len >= window:
                    for j in (i, neighbor):
                        max_left[j], max_right[j] = max(max_left[j], left_len), max(
                            max_right[j], right_len
                        )
            larger.insert(position, (context, i))

    repeats = []
    for (_, _, payload), left_len, right_len in zip(suffixes, max_left, max_right):
        if right_len:
            row_id, text_hash, start = _LOCATION_STRUCT.unpack_from(payload)
            anchor = start + len(payload) - _LOCATION_STRUCT.size
            repeats.append((row_id, text_hash, anchor - left_len, anchor + right_len))
    return repeats


def _with_hot_cores(
    texts: DataFrame, config: AnchorConfig, hot_threshold: float, level: int = 0
) -> AnchorConfig:
    """Add the cores estimated to have at least `hot_threshold` distinct segments (at most a few per bucket)."""

    def extract_cores(batches: Batches) -> Iterator[Columns]:
        for builder in _build_runs(batches, config):
            pairs = [
                (core, key[2])
                for key, (core, _) in builder.segments.items()
                if key[0] == level
            ]
            yield [
                [core for core, _ in pairs],
                [xxhash.xxh32_intdigest(segment) for _, segment in pairs],
            ]

    sample = texts.where(
        F.pmod(F.xxhash64(*_ROW_KEY), F.lit(2**30))
        < 2**30 * _HOT_CORE_SAMPLE_COUNT / hot_threshold
    )
    counts = summarize(
        map_batches(sample, extract_cores, "core long, segment long"),
        "core",
        count=F.count_distinct("segment"),
    )
    hot_cores = {
        row.core
        for row in counts.where(F.col("count") >= _HOT_CORE_SAMPLE_COUNT).collect()
    }
    refined_config = replace(config, hot_cores=config.hot_cores | hot_cores)
    is_final = not hot_cores or level + 2 == len(config.reaches)
    return (
        refined_config
        if is_final
        else _with_hot_cores(texts, refined_config, hot_threshold, level + 1)
    )


def _find_repeats(texts: DataFrame, window: int) -> DataFrame:
    spark = texts.sparkSession
    base_config = AnchorConfig(window)
    num_partitions = get_shuffle_partitions(spark)
    text_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    num_buckets = num_partitions * math.ceil(
        text_bytes / BUCKET_TEXT_BYTES / num_partitions
    )
    hot_threshold = max(
        text_bytes / base_config.reaches[0] / num_buckets, MIN_HOT_SEGMENTS
    )
    broadcast_config = spark.sparkContext.broadcast(
        _with_hot_cores(texts, base_config, hot_threshold)
    )

    def sort_runs(batches: Batches) -> Iterator[Columns]:
        for builder in _build_runs(batches, broadcast_config.value):
            yield list(zip(*builder.rows(num_buckets)))

    runs = map_batches(
        texts, sort_runs, f"bucket int, run binary, {_REPEATS_SCHEMA}"
    ).repartitionById(num_partitions, "bucket")
    return map_groups(
        runs,
        ["bucket"],
        lambda bucket: _find_bucket_repeats(bucket, base_config),
        _REPEATS_SCHEMA,
    )


def remove_repeats(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove all bytes covered by a `window`-byte substring that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. A substring may repeat within one text or overlap itself, but never crosses
    texts, and all its occurrences are removed. Returns `doc_id`, `n_bytes`, the maximal `removed` spans as byte
    offsets, and the `kept` bytes, which may contain a partial character at a span boundary.

    Null text is treated as empty. Every row is processed and returned, so duplicate rows count as repeats, and `doc_id`
    may be null. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= window <= 2**15:
        raise ValueError(f"The window must be from 1 to {2**15} bytes, not {window}")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    keyed_docs = docs.select(
        "doc_id", *alias_columns(row_id=row_id, text_hash=F.xxhash64(text), text=text)
    )

    repeats = _find_repeats(
        keyed_docs.where(F.length("text") >= window).select(*_ROW_KEY, "text"), window
    )
    row_spans = summarize(
        repeats,
        *_ROW_KEY,
        found=F.collect_list(spans.span(F.col("start"), F.col("end"), "repeat")),
    )
    removed = spans.merge_spans(F.coalesce("found", spans.empty_spans()))
    joined = splittable_join(
        keyed_docs, row_spans.hint("shuffle_hash"), _ROW_KEY
    ).select("doc_id", "text", removed.alias("removed"))

    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    fragments = F.transform(
        spans.find_gaps(F.col("removed"), F.length("text")),
        lambda gap: F.substring(
            "text", gap["start"] + 1, gap["end"] - gap["start"]
        ).cast("string"),
    )
    deduped = F.array_join(fragments, "").cast("binary")
    return joined.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "removed",
        deduped.alias("kept"),
    )
