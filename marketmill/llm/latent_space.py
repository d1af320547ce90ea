"""Latent semantic analysis of TF-IDF passage vectors using a distributed randomized SVD.

See Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011). The passage matrix A stays on the
executors, where each pass multiplies a broadcast basis by A^T A. Only matrices with `NUM_FEATURES` rows are ever
collected, regardless of corpus size.

A large corpus is represented by a sketch, so it is scanned once for any number of passes and fitted spaces. Each
passage is added with a random sign to one of `SKETCH_ROWS` rows, which preserves A^T A in expectation. See Clarkson and
Woodruff, "Low Rank Approximation and Regression in Input Sparsity Time" (2013).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    release_memory,
    rebatch_by_bytes,
    materialize,
)
from marketmill.llm.words import (
    Ragged,
    hash_normalized_words,
    concat_ranges,
    counts_to_offsets,
    mix64,
)

# Words are hashed to this many terms. Term 0 pads the end of a text and has zero weight.
NUM_FEATURES = 2**15

# Sliding window step, in words. Each passage spans two strides.
STRIDE = 12

SKETCH_ROWS = 512

BATCH_BYTES = 2**21

_OVERSAMPLING = 16
_NUM_BANDS = 8
_PASSAGE_BATCH_SIZE = 2**14
_ROW_BATCH_SIZE = 32
_SKETCH_TASKS = 2

# A sparse count vector: the nonzero term indices, and their counts in the smallest integer type that fits.
_SPARSE_ROW_SCHEMA = "row int, terms binary, counts binary"


@dataclass(frozen=True)
class Passages:
    """Overlapping passages of a batch of texts, each with a `text` index, `start` word offset and `first` stride index.

    Terms are deduplicated within each stride, so a repeated word cannot dominate a passage.
    """

    strides: np.ndarray
    text: np.ndarray
    start: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, words: Ragged) -> "Passages":
        stride_counts = np.maximum(-(-words.lengths // STRIDE), 2)
        offsets = counts_to_offsets(stride_counts)
        terms = np.zeros(offsets[-1] * STRIDE, np.intp)
        terms[concat_ranges(offsets[:-1] * STRIDE, words.lengths)] = np.maximum(
            words.values % np.uint64(NUM_FEATURES), 1
        )
        terms = np.sort(terms.reshape(-1, STRIDE), axis=1)
        terms[np.diff(terms, prepend=0) == 0] = 0
        text_indices = np.repeat(np.arange(len(words)), stride_counts - 1)
        positions = concat_ranges(0, stride_counts - 1)
        return cls(
            terms, text_indices, positions * STRIDE, offsets[text_indices] + positions
        )

    def parts(self) -> Iterator["Passages"]:
        """Yield the passages in batches, so a very long text never has all its vectors in memory at once."""
        for start in range(0, len(self.first), _PASSAGE_BATCH_SIZE):
            batch_slice = slice(start, start + _PASSAGE_BATCH_SIZE)
            first = self.first[batch_slice]
            yield Passages(
                self.strides[first[0] : first[-1] + 2],
                self.text[batch_slice],
                self.start[batch_slice],
                first - first[0],
            )

    def terms(self, indices: np.ndarray) -> np.ndarray:
        """Return one row of terms for each passage in `indices`."""
        return self.strides[self.first[indices, None] + [0, 1]].reshape(-1, 2 * STRIDE)

    def take(self, indices: np.ndarray) -> "Passages":
        """Return the passages at `indices`, each with its own copy of its two strides."""
        strides = self.terms(indices).reshape(-1, STRIDE)
        return Passages(
            strides,
            self.text[indices],
            self.start[indices],
            2 * np.arange(len(indices)),
        )

    def holders(self) -> np.ndarray:
        """Return each term's document frequency, counted in strides. Index 0 holds the total number of strides."""
        return np.r_[
            len(self.strides),
            np.bincount(self.strides.ravel(), minlength=NUM_FEATURES)[1:],
        ]

    def sums(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the sum of each passage's term vectors."""
        stride_sums = np.empty((len(self.strides), term_vectors.shape[1]), np.float32)
        for start in range(0, len(self.strides), 64):
            term_vectors.take(self.strides[start : start + 64].T, axis=0).sum(
                axis=0, out=stride_sums[start : start + 64]
            )
        return stride_sums[self.first] + stride_sums[self.first + 1]

    def sums_by_term(self, passage_vectors: np.ndarray) -> np.ndarray:
        """For each term, sum the vectors of the passages that contain it. This is the transpose of `sums`."""
        stride_sums = np.zeros((len(self.strides), passage_vectors.shape[1]))
        stride_sums[self.first] += passage_vectors
        stride_sums[self.first + 1] += passage_vectors
        return np.float32(
            [
                np.bincount(self.strides.ravel(), column.repeat(STRIDE), NUM_FEATURES)
                for column in stride_sums.T
            ]
        ).T


@dataclass(frozen=True)
class LatentSpace:
    """A fitted latent space: each term's IDF weight and its IDF-weighted vector."""

    idf: np.ndarray
    term_vectors: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return L2-normalized passage embeddings. A passage without words gets the zero vector."""
        vectors = passages.sums(self.term_vectors)
        return (
            vectors
            / np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-20)[:, None]
        )

    def weights(self, word_hashes: np.ndarray) -> np.ndarray:
        return self.idf[np.maximum(word_hashes % np.uint64(NUM_FEATURES), 1)]


@dataclass(frozen=True)
class CorpusSketch:
    """A CountSketch of a corpus's passages: materialized `rows` with a `weight`, and stride counts per term (`holders`)."""

    rows: DataFrame
    holders: np.ndarray

    def weighted(self, weight: float) -> "CorpusSketch":
        return replace(self, rows=self.rows.withColumn("weight", F.lit(weight)))


def sketch_corpus(texts: DataFrame) -> CorpusSketch:
    """Sketch all passages of the `text` column in one scan. Each row's `seed` determines how its passages are hashed.

    The sums are integers, so the result doesn't depend on the partitioning.
    """

    def sketch_partition(batches: Batches) -> Iterator[Columns]:
        sketch = np.zeros((SKETCH_ROWS, NUM_FEATURES), np.int32)
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            batch_passages = Passages.of(hash_normalized_words(batch["text"]))
            doc_freqs += batch_passages.holders()
            for passages in batch_passages.parts():
                hashes = mix64(
                    (batch["seed"].to_numpy()[passages.text] + passages.start).view(
                        np.uint64
                    )
                )
                row_indices, is_negative = np.divmod(
                    hashes.view(np.int64) % (2 * SKETCH_ROWS), 2
                )
                flat_indices = row_indices[:, None] * NUM_FEATURES + passages.terms(
                    np.arange(len(row_indices))
                )
                np.add.at(
                    sketch.ravel(),
                    flat_indices.ravel(),
                    (1 - 2 * is_negative).astype(np.int32).repeat(2 * STRIDE),
                )
        return _serialize_sparse_rows([*enumerate(sketch), (SKETCH_ROWS, doc_freqs)])

    def merge_partial_rows(batches: Batches) -> Iterator[Columns]:
        by_row = groupby(_deserialize_sparse_rows(batches), itemgetter(0))
        return _serialize_sparse_rows(
            (row_index, sum(counts for _, counts in partials))
            for row_index, partials in by_row
        )

    partial_rows = (
        map_batches(texts.select("seed", "text"), sketch_partition, _SPARSE_ROW_SCHEMA)
        .repartition("row")
        .sortWithinPartitions("row")
    )
    rows = materialize(
        map_batches(partial_rows, merge_partial_rows, _SPARSE_ROW_SCHEMA),
        "corpus-sketch",
    )
    doc_freq_rows = dict(
        _deserialize_sparse_rows(
            rows.where(F.col("row") == SKETCH_ROWS).toArrow().to_batches()
        )
    )
    doc_freqs = doc_freq_rows.get(SKETCH_ROWS, np.zeros(NUM_FEATURES, np.int64))
    return CorpusSketch(
        rows.where(F.col("row") < SKETCH_ROWS).coalesce(_SKETCH_TASKS), doc_freqs
    ).weighted(1.0)


def _serialize_sparse_rows(rows: Iterable[tuple[int, np.ndarray]]) -> Iterator[Columns]:
    def serialize_row(row_index: int, counts: np.ndarray) -> tuple[int, bytes, bytes]:
        terms = np.flatnonzero(counts != 0)
        min_dtype = np.min_scalar_type(-1 - int(np.abs(counts[terms]).max()))
        return (
            row_index,
            terms.astype(np.uint16).tobytes(),
            counts[terms].astype(min_dtype).tobytes(),
        )

    serialized_rows = (
        serialize_row(row_index, counts) for row_index, counts in rows if counts.any()
    )
    while batch := list(islice(serialized_rows, _ROW_BATCH_SIZE)):
        yield list(zip(*batch))


def _deserialize_sparse_rows(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in rebatch_by_bytes(batches, "terms", BATCH_BYTES):
        for row_index, terms, counts in zip(
            *batch.select(["row", "terms", "counts"]).to_pydict().values()
        ):
            indices = np.frombuffer(terms, np.uint16)
            dense = np.zeros(NUM_FEATURES, np.int64)
            dense[indices] = np.frombuffer(counts, f"i{len(counts) // len(indices)}")
            yield row_index, dense


def compute_idf(texts: DataFrame, corpus: CorpusSketch | None = None) -> np.ndarray:
    """Compute each term's smoothed IDF over `texts` and the optional `corpus`, treating each stride as a document."""

    def count_doc_freqs(batches: Batches) -> Iterator[Columns]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            doc_freqs += Passages.of(hash_normalized_words(batch["text"])).holders()
        yield [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]]

    term_counts = (
        map_batches(texts, count_doc_freqs, "term long, holders long")
        .groupBy("term")
        .agg(F.sum("holders"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        term_counts[0].to_numpy(), term_counts[1].to_numpy(), NUM_FEATURES
    ) + (corpus.holders if corpus else 0)
    idf = np.log((doc_freqs[0] + 2) / (doc_freqs + 1))
    idf[0] = 0
    return idf.astype(np.float32)


def fit_latent_space(
    texts: DataFrame,
    idf: np.ndarray,
    rank: int,
    max_singular_value: float = np.inf,
    num_passes: int = 2,
    seed: int = 0,
    corpus: CorpusSketch | None = None,
) -> LatentSpace:
    """Fit a latent space from the top singular vectors of the passages in `text`, each scaled by its row's `weight`.

    Components whose singular value exceeds `max_singular_value` are scaled down to it. These capture a language's
    common words, which would otherwise make all its passages look similar. Rows of `corpus` count as extra passages.
    """
    if corpus:
        texts = texts.unionByName(corpus.rows, allowMissingColumns=True)
    basis = np.random.default_rng(seed).standard_normal(
        (NUM_FEATURES, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(num_passes):
        _multiply_by_gram_matrix(basis, texts, idf)
        eigenvalues, eigenvectors = np.linalg.eigh((basis.T @ basis).astype(float))
        top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1]
        basis = basis @ (
            eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])
        ).astype(np.float32)
        release_memory()
    # The eigenvalues of the product's Gram matrix are the fourth powers of A's singular values.
    shrinkage = np.minimum(
        max_singular_value / eigenvalues[top_indices[:rank]] ** 0.25, 1
    ).astype(np.float32)
    return LatentSpace(idf, idf[:, None] * basis[:, :rank] * shrinkage)


def _multiply_by_gram_matrix(
    basis: np.ndarray, texts: DataFrame, idf: np.ndarray
) -> None:
    """Multiply `basis` by A^T A in place."""
    basis *= idf[:, None]
    broadcast_basis = texts.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(batches: Batches) -> Iterator[Columns]:
        total = 0
        for batch in batches:
            for product in _compute_gram_products(batch, broadcast_basis.value):
                total += product
        if np.any(total):
            yield [
                list(range(_NUM_BANDS)),
                [band.tobytes() for band in np.split(total, _NUM_BANDS)],
            ]

    def sum_band(band: pa.Table) -> Columns:
        total = sum(
            np.frombuffer(partial_sum, np.float32).astype(float)
            for partial_sum in band["values"].to_pylist()
        )
        return [[band["band"][0].as_py()], [total.astype(np.float32).tobytes()]]

    schema = "band int, values binary"
    bands = map_groups(
        map_batches(texts, multiply_partition, schema), ["band"], sum_band, schema
    ).collect()
    broadcast_basis.unpersist()
    for band, values in bands:
        np.split(basis, _NUM_BANDS)[band][:] = np.frombuffer(
            values, np.float32
        ).reshape(NUM_FEATURES // _NUM_BANDS, -1)
    basis *= idf[:, None]


def _compute_gram_products(
    batch: pa.RecordBatch, basis: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield partial products of the batch's Gram matrix with `basis`. Rows with a null `text` are sketch rows."""
    for text_batch in rebatch_by_bytes(
        [batch.filter(batch["text"].is_valid())], "text", BATCH_BYTES
    ):
        for passages in Passages.of(hash_normalized_words(text_batch["text"])).parts():
            weights = text_batch["weight"].to_numpy()[passages.text, None]
            yield passages.sums_by_term(passages.sums(basis) * weights**2)
    sketch_rows = batch.filter(batch["text"].is_null())
    for start in range(0, len(sketch_rows), _ROW_BATCH_SIZE):
        chunk = sketch_rows.slice(start, _ROW_BATCH_SIZE)
        rows = np.float32(
            [counts for _, counts in _deserialize_sparse_rows([chunk])]
        ) * np.float32(chunk["weight"].to_numpy()[:, None])
        yield rows.T @ (rows @ basis)
