"""Benchmark decontamination: detect documents that contain benchmark items, verbatim or paraphrased.

Every corpus passage is embedded in a latent semantic space and compared with the benchmark's passages by cosine
similarity. Exact n-gram matches are also looked up by hash, so finding them never depends on the embedding. Each hit is
then verified at the word level, using the longest common subsequence (LCS) with the item. If that indicates only a
paraphrase, the item's answer must also appear nearby.

The benchmark is split into blocks of bounded size, and each block is broadcast for one scan of the corpus.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm.latent_space import (
    BATCH_BYTES,
    STRIDE,
    CorpusSketch,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
    sketch_corpus,
)
from marketmill.llm.runtime import (
    Batches,
    Columns,
    broadcast_if_small,
    map_batches,
    rebatch_by_bytes,
    materialize,
    whole_text,
)
from marketmill.llm.words import Ragged, hash_normalized_words, counts_to_offsets
from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.joins import splittable_join, union_all
from marketmill.sources.tables import literal_table

log = logging.getLogger(__name__)

LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, position long, cosine double, lcs_share double, has_answer boolean"

# A hit is verified by comparing a window of this many item words (one per bit of a uint64) with a document window of
# the same size plus a margin on each side.
_SECTION_WORDS = 64
_MARGIN_WORDS = 24

# Spark regex equivalent of the word tokenization in `hash_normalized_words`.
_WORD_PATTERN = r"\p{IsHan}|[\pL\pM\pN&&\P{IsHan}]+"

_HIT_BATCH_SIZE = 1024
_COSINE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds and search settings for leak detection.

    A corpus passage is a hit if its cosine similarity to an item passage is at least `min_cosine` and the words it
    shares with the item make up `min_overlap` of that item passage's IDF weight. The overlap check is needed because a
    single rare word can make two embeddings similar. Regardless of similarity, a passage is also a hit if an exact
    match of `verbatim_words` consecutive item words, or of an entire shorter item, starts in it.

    A hit is a leak if it contains `verbatim_words` consecutive item words. Otherwise it must cover `min_coverage` of
    the item's word weight, and the LCS must include either `copied_share` of the item's words or, if the answer is
    present, `reworded_share` of them and at least `min_item_words`. A question with fewer words could match by chance,
    so it is concatenated with its answer, and a copy must match `min_item_words` of the combined text. Items that are
    still too short are skipped, and their count is logged as a warning.

    The latent space is fitted to one benchmark block and the full corpus; word frequencies and the search also cover
    the full corpus. A space can only distinguish a limited number of passages, so each block is capped at roughly
    `passages_per_dimension` passages for each of the `rank` dimensions, and at roughly `block_bytes` of text.
    """

    min_cosine: float = 0.5
    min_overlap: float = 0.25
    verbatim_words: int = 13
    min_coverage: float = 0.5
    copied_share: float = 0.7
    reworded_share: float = 0.4
    answer_coverage: float = 0.6
    min_item_words: int = 8
    rank: int = 128
    block_bytes: int = 2**22
    passages_per_dimension: int = 16


class _NgramIndex:
    """Hash index from item n-grams to the passages they start in. Items under `ngram_size` words are indexed whole."""

    def __init__(self, words: Ragged, passages: Passages, ngram_size: int):
        item_idx = words.rows
        ngram_sizes = np.minimum(words.lengths, ngram_size)[item_idx]
        remaining_words = words.offsets[item_idx + 1] - np.arange(len(item_idx))
        self.lengths = set(np.unique(ngram_sizes).tolist())
        entries = [np.empty((0, 2), np.int64)]
        for size, hashes in _hash_ngrams(words, self.lengths):
            positions = np.flatnonzero(
                (ngram_sizes == size) & (remaining_words >= size)
            )
            entries.append(
                np.column_stack(
                    [hashes[positions], _locate_passages(words, passages, positions)]
                )
            )
        self.hashes, self.queries = np.unique(np.concatenate(entries), axis=0).T.copy()
        self.is_taken = np.zeros(2 ** (len(self.hashes).bit_length() + 5), bool)
        self.is_taken[self.hashes & (len(self.is_taken) - 1)] = True

    def matches(self, words: Ragged, passages: Passages) -> Iterator[np.ndarray]:
        """Yield bounded batches of (text passage, item passage) pairs in which n-grams with equal hashes start."""
        for _, hashes in _hash_ngrams(words, self.lengths):
            positions = np.flatnonzero(self.is_taken[hashes & (len(self.is_taken) - 1)])
            lower, upper = (
                np.searchsorted(self.hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            passage_idx = _locate_passages(words, passages, positions)
            offsets = counts_to_offsets(upper - lower)
            for start in range(0, offsets[-1], _HIT_BATCH_SIZE):
                pair_idx = np.arange(start, min(start + _HIT_BATCH_SIZE, offsets[-1]))
                ngram_idx = np.searchsorted(offsets, pair_idx, "right") - 1
                yield np.unique(
                    [
                        passage_idx[ngram_idx],
                        self.queries[lower[ngram_idx] + pair_idx - offsets[ngram_idx]],
                    ],
                    axis=1,
                )


def _hash_ngrams(
    words: Ragged, ngram_sizes: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with the hashes of the n-grams starting at each word. N-grams may cross text boundaries."""
    values = words.values.view(np.int64)
    hashes = np.zeros(len(values) + 1, np.int64)
    for size in range(1, max(ngram_sizes, default=0) + 1):
        hashes = hashes[:-1] * 0x5851F42D4C957F2D
        hashes += values[size - 1 :]
        if size in ngram_sizes:
            yield size, hashes


def _locate_passages(
    words: Ragged, passages: Passages, positions: np.ndarray
) -> np.ndarray:
    """Return the index of the last passage starting at or before each position in the flattened word array."""
    return (
        np.searchsorted(
            words.offsets[passages.text] + passages.start, positions, "right"
        )
        - 1
    )


class _BenchmarkSearcher:
    """Searches batches of texts for the items in one benchmark block."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, config: LeakDetectionConfig
    ):
        self.space = space
        self.rule = config
        self.item_ids = items["item_id"].combine_chunks()
        self.words, self.answers = (
            hash_normalized_words(items[column].combine_chunks())
            for column in ("text", "answer")
        )
        self.needed_words = np.where(
            items["is_joined"].to_numpy(), config.min_item_words, 0
        )
        passages = Passages.of(self.words)
        self.item = passages.text
        self.offset = passages.start
        # A partial passage has a lower maximum similarity to a full-length one, so scale up its cosine to compensate.
        fill_ratio = np.minimum(
            (self.words.lengths[self.item] - self.offset) / (2 * STRIDE), 1
        )
        self.reach = np.sqrt(fill_ratio).astype(np.float32)
        self.queries = np.ascontiguousarray(space.embed(passages).T / self.reach)
        self.needed_overlap = (
            config.min_overlap * passages.sums(space.idf[:, None])[:, 0]
        )
        self.item_terms = np.zeros(
            2 ** max(len(self.words.values).bit_length() + 4, 20), bool
        )
        self.item_terms[
            self._slots(self.item, passages.terms(np.arange(len(self.item))))
        ] = True
        self.runs = _NgramIndex(self.words, passages, config.verbatim_words)

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        """Return the highest-scoring leak for each (text, item) pair."""
        words = hash_normalized_words(batch["text"])
        best_leaks = {}
        passages = Passages.of(words)
        semantic_hits = chain.from_iterable(map(self._hits, passages.parts()))
        for text, position, query, cosine in chain(
            semantic_hits, self._exact_hits(words, passages)
        ):
            for hit, lcs_share, has_answer in self._verified(
                words, text, position, query
            ):
                pair = (text[hit], self.item[query[hit]])
                leak = (lcs_share, has_answer, float(cosine[hit]), position[hit])
                best_leaks[pair] = max(leak, best_leaks.get(pair, leak))
        if not best_leaks:
            return []
        (texts, items), (lcs_shares, answer_flags, cosines, positions) = zip(
            *best_leaks
        ), zip(*best_leaks.values())
        matched_docs = batch.select(["doc_id", "text_hash"]).take(list(texts))
        return [
            *matched_docs.columns,
            self.item_ids.take(list(items)),
            positions,
            cosines,
            lcs_shares,
            answer_flags,
        ]

    def _hits(self, passages: Passages) -> Iterator[list[np.ndarray]]:
        """Yield bounded batches of (text, position, query, cosine) that meet the cosine and overlap thresholds."""
        vectors, batch_size, pending = (
            self.space.embed(passages),
            max(_COSINE_BATCH_SIZE // len(self.item), 64),
            [],
        )
        for start in range(0, len(vectors), batch_size):
            scores = vectors[start : start + batch_size] @ self.queries
            passage_idx, query = np.divmod(
                np.flatnonzero(scores >= self.rule.min_cosine), len(self.item)
            )
            terms = passages.terms(start + passage_idx)
            overlap = (
                self.space.idf[terms]
                * self.item_terms[self._slots(self.item[query], terms)]
            ).sum(axis=1)
            passage_idx, query = (
                column[overlap >= self.needed_overlap[query]]
                for column in (passage_idx, query)
            )
            cosine = scores[passage_idx, query] * self.reach[query]
            pending.append(
                (
                    passages.text[start + passage_idx],
                    passages.start[start + passage_idx],
                    query,
                    cosine,
                )
            )
            if sum(
                len(hits[0]) for hits in pending
            ) >= _HIT_BATCH_SIZE or start + batch_size >= len(vectors):
                columns, pending = [
                    np.concatenate(column) for column in zip(*pending)
                ], []
                for offset in range(0, len(columns[0]), _HIT_BATCH_SIZE):
                    yield [
                        column[offset : offset + _HIT_BATCH_SIZE] for column in columns
                    ]

    def _exact_hits(
        self, words: Ragged, passages: Passages
    ) -> Iterator[list[np.ndarray]]:
        """Yield batches of (text, position, query, cosine) for pairs that share an n-gram, regardless of similarity."""
        for passage_idx, query in self.runs.matches(words, passages):
            matched = passages.take(passage_idx)
            cosine = (
                np.einsum("ij,ji->i", self.space.embed(matched), self.queries[:, query])
                * self.reach[query]
            )
            yield [matched.text, matched.start, query, cosine]

    def _slots(self, items: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Hash each (item, term) pair to a slot in `item_terms`. A collision only causes an extra hit to be verified."""
        return (items[:, None] * 0x9E3779B1 + terms) & (len(self.item_terms) - 1)

    def _verified(
        self, words: Ragged, text: np.ndarray, position: np.ndarray, query: np.ndarray
    ) -> Iterator[tuple[int, float, bool]]:
        """Yield the hit index, the item's LCS share and whether the answer is present, for each confirmed leak."""
        config = self.rule
        item_idx = self.item[query]
        offset = self.offset[query]
        item_length = self.words.lengths[item_idx]
        window_start = np.clip(
            offset + STRIDE - _SECTION_WORDS // 2,
            0,
            np.maximum(item_length - _SECTION_WORDS, 0),
        )
        item_window, in_item = _windows(
            self.words, item_idx, window_start, _SECTION_WORDS
        )
        text_window, in_text = _windows(
            words,
            text,
            position - offset + window_start - _MARGIN_WORDS,
            _SECTION_WORDS + 2 * _MARGIN_WORDS,
        )
        masks = build_match_masks(
            np.where(in_text, text_window >> 32, 0),
            np.where(in_item, item_window >> 32, 1),
        )

        weights = self.space.weights(item_window) * in_item
        is_present = np.unpackbits(
            np.bitwise_or.reduce(masks)[:, None].view(np.uint8),
            axis=1,
            bitorder="little",
        )
        is_covered = (weights * is_present).sum(
            axis=1
        ) >= config.min_coverage * weights.sum(axis=1)
        lcs_length = compute_lcs_lengths(masks)
        lcs_share = lcs_length / in_item.sum(axis=1)
        is_near_copy = (
            is_covered
            & (lcs_share >= config.copied_share)
            & (lcs_length >= self.needed_words[item_idx])
        )
        is_copied = has_common_ngram(masks, config.verbatim_words) | is_near_copy
        is_paraphrased = (
            is_covered
            & (lcs_share >= config.reworded_share)
            & (lcs_length >= config.min_item_words)
        )
        for hit in np.flatnonzero(is_copied | is_paraphrased):
            has_answer = self._has_answer(
                words[text[hit]], position[hit] - offset[hit], item_idx[hit]
            )
            if is_copied[hit] or has_answer:
                yield hit, float(lcs_share[hit]), has_answer

    def _has_answer(self, text: np.ndarray, item_start: int, item_idx: int) -> bool:
        question = self.words[item_idx]
        answer = self.answers[item_idx]
        if not len(answer):
            answer = question[-min(len(question) // 3, STRIDE) :]
        context = text[
            max(item_start - _MARGIN_WORDS, 0) : item_start
            + len(question)
            + len(answer)
            + _MARGIN_WORDS
        ]
        weights = self.space.weights(answer)
        return bool(
            weights[np.isin(answer, context)].sum()
            >= self.rule.answer_coverage * weights.sum()
        )


def _windows(
    words: Ragged, rows: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a window of `width` words from each start position, and a mask of those within the row's bounds."""
    positions = starts[:, None] + np.arange(width)
    in_bounds = (positions >= 0) & (positions < words.lengths[rows, None])
    return (
        words.values.take(words.offsets[rows, None] + positions, mode="clip"),
        in_bounds,
    )


def build_match_masks(text_windows: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Return a 64-bit mask of the matching section words for each text window word (axis 0) and pair (axis 1)."""
    is_equal = text_windows.T.astype(np.uint32)[:, :, None] == sections.astype(
        np.uint32
    )
    return (
        np.packbits(is_equal.ravel(), bitorder="little")
        .view("<u8")
        .reshape(is_equal.shape[:2])
    )


def compute_lcs_lengths(masks: np.ndarray) -> np.ndarray:
    """Compute each pair's longest common subsequence length using Hyyrö's bit-parallel recurrence."""
    unmatched = ~np.zeros(masks.shape[1], np.uint64)
    for mask in masks:
        matching = unmatched & mask
        unmatched = (unmatched + matching) | (unmatched - matching)
    return np.bitwise_count(~unmatched)


def has_common_ngram(masks: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return whether each pair shares `ngram_size` consecutive words."""
    for _ in range(ngram_size - 1):
        masks = masks[:-1] & masks[1:] >> np.uint64(1)
    return masks.any(axis=0)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the word `position` of the best-matching passage.

    The benchmark has `item_id`, `text` and an optional `answer`. If an item has no answer, the end of its text is used.
    Case and punctuation are ignored, and an ideograph counts as a word. A null text or answer is treated as empty, and
    an empty document never matches. Rows with a duplicate or null id are searched normally and distinguished by
    `text_hash`. Other columns are ignored, and the result is empty if either input is empty.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"),
        *alias_columns(text_hash=_text_hash(), text=whole_text()),
    )
    items = _prepare_benchmark_items(benchmark, config)
    num_blocks = _count_blocks(items, config)
    if not num_blocks:
        return literal_table(spark, [], LEAK_SCHEMA)

    corpus = sketch_corpus(texts.withColumn("seed", F.xxhash64("doc_id", "text_hash")))
    idf = compute_idf(items.select("text"), corpus)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return union_all(
        _search_benchmark_block(
            texts, items.where(block_id == block), corpus, idf, config
        )
        for block in range(num_blocks)
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, config: LeakDetectionConfig
) -> DataFrame:
    """Deduplicate items, append the answer to short questions (`is_joined`), and drop items that are still too short."""
    answer = whole_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"), *alias_columns(text=whole_text(), answer=answer)
    ).distinct()
    is_short = _word_count("text") < config.min_item_words
    text = F.when(F.col("is_joined"), F.concat_ws(" ", "text", "answer")).otherwise(
        F.col("text")
    )
    items = items.withColumn("is_joined", is_short).withColumn("text", text)
    if num_skipped := items.where(is_short).count():
        log.warning(
            "Benchmark items too short to search for (under %d words): %d",
            config.min_item_words,
            num_skipped,
        )
    return items.where(~is_short)


def _count_blocks(items: DataFrame, config: LeakDetectionConfig) -> int:
    num_passages = F.greatest(F.ceil(_word_count("text") / STRIDE) - 1, F.lit(1))
    blocks_by_passages = F.sum(num_passages) / (
        config.rank * config.passages_per_dimension
    )
    blocks_by_bytes = (
        F.sum(F.octet_length(F.concat("text", "answer"))) / config.block_bytes
    )
    return (
        items.agg(F.ceil(F.greatest(blocks_by_passages, blocks_by_bytes))).first()[0]
        or 0
    )


def _search_benchmark_block(
    texts: DataFrame,
    items: DataFrame,
    corpus: CorpusSketch,
    idf: np.ndarray,
    config: LeakDetectionConfig,
) -> DataFrame:
    spark, block = texts.sparkSession, items.toArrow()
    if not len(block):
        return literal_table(spark, [], LEAK_SCHEMA)
    passages = Passages.of(hash_normalized_words(block["text"].combine_chunks()))
    # Weight the benchmark above the corpus, so the latent space is most discriminative where the search needs it.
    corpus_weight = 0.5 / math.sqrt(
        max(corpus.holders[1:].sum() / np.count_nonzero(passages.strides), 1)
    )
    passage_norm = math.sqrt(passages.sums(idf[:, None] ** 2).mean())
    questions = items.repartition(1).select("text", F.lit(1.0).alias("weight"))
    space = fit_latent_space(
        questions, idf, config.rank, passage_norm, corpus=corpus.weighted(corpus_weight)
    )
    broadcast_searcher = spark.sparkContext.broadcast(
        _BenchmarkSearcher(block, space, config)
    )

    def search(batches: Batches) -> Iterator[Columns]:
        return map(
            broadcast_searcher.value.leaks,
            rebatch_by_bytes(batches, "text", BATCH_BYTES),
        )

    leaks = materialize(map_batches(texts, search, LEAK_SCHEMA), "leaks")
    broadcast_searcher.unpersist()
    return leaks


def _word_count(column: str) -> Column:
    return F.regexp_count(column, F.lit(_WORD_PATTERN))


def _text_hash() -> Column:
    return F.xxhash64(whole_text())


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, the number of leaked items and the most severe leak."""
    worst_leak = F.max(F.struct("lcs_share", "has_answer", "cosine", "item_id"))
    leaks = find_leaks(docs, benchmark, config).withColumn("id", _id_or_zero())
    leaks_by_doc = summarize(
        leaks,
        "id",
        "text_hash",
        n_items=F.size(F.collect_set(F.struct("item_id"))),
        worst=worst_leak,
    )
    doc_keys = docs.select(
        "doc_id", *alias_columns(id=_id_or_zero(), text_hash=_text_hash())
    )
    status_cols = alias_columns(
        contaminated=F.col("worst").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)).cast("long"),
    )
    return splittable_join(doc_keys, leaks_by_doc, ["id", "text_hash"]).select(
        "doc_id", *status_cols, "worst.*"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop the rows flagged by `find_leaks`, preserving all columns."""
    leaks = broadcast_if_small(
        find_leaks(docs, benchmark, config).select(
            _id_or_zero().alias("id"), "text_hash"
        )
    )
    return docs.join(
        leaks,
        (_id_or_zero() == leaks["id"]) & (_text_hash() == leaks["text_hash"]),
        "anti",
    )


def _id_or_zero() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
