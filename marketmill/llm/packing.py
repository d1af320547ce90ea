"""Pack tokenized documents into training sequences with online sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (JACM 2006). Each input partition is packed
independently into its own sequences, so there is no shuffle and a failed task can simply be retried.
"""

from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.encoders import TokenIdEncoder, broadcast_encoder
from marketmill.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    rebatch_by_bytes,
    whole_text,
)
from marketmill.llm.words import counts_to_offsets

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "padded_length long, ids binary"
)

_BATCH_BYTES = 2**21
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Track open windows (bins) by fill level. `counts[level]` is the number of windows that hold `level` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self.open_windows = 0
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]
        self._tokens = 0

    def best_level(self, size: int) -> int:
        """Return the highest fill level where a piece minimizes the sum of squared counts; 0 means a new window."""
        source_counts = self.counts[: self.capacity - size + 1]
        cost_delta = 2 * (self.counts[size:] - source_counts + 1)
        # Empty and full windows are excluded from the sum of squares.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Iterator[Window]:
        """Add a piece of any length and yield the windows it fills."""
        self._tokens += len(piece.ids)
        while len(piece.ids) > self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._windows[level].append(window)
            self.counts[level] += 1
            self.open_windows += 1

    def close(self, max_padding: float) -> Iterator[Window]:
        """Flush all open windows: yield the fullest unchanged within the padding budget, then rechunk the rest."""
        padding_budget, self._tokens = max_padding * self._tokens, 0
        pieces_to_rechunk: list[Piece] = []
        for level in range(self.capacity - 1, 0, -1):
            while self.counts[level]:
                padding_budget -= self.capacity - level
                if padding_budget >= 0:
                    yield self._take(level)
                else:
                    pieces_to_rechunk += self._take(level)
        yield from _concat_and_chunk(pieces_to_rechunk, self.capacity)

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        self.open_windows -= 1
        return self._windows[level].pop()


def _concat_and_chunk(pieces: list[Piece], capacity: int) -> Iterator[Window]:
    window, remaining_capacity = [], capacity
    for piece in pieces:
        if len(piece.ids) >= remaining_capacity:
            head, piece = piece.cut(remaining_capacity)
            yield [*window, head]
            window, remaining_capacity = [], capacity
        if len(piece.ids):
            window.append(piece)
            remaining_capacity -= len(piece.ids)
    if window:
        yield window


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 1,
    max_padding: float = 0.005,
    max_open_windows: int = 8192,
) -> DataFrame:
    """Return one row per document piece, placed at `offset` in a sequence of at most `capacity` tokens.

    Each document is the token ids of its full `text` followed by `eos_token_id`. A document longer than `capacity` is
    first split into full sequences, and the remainder is packed. Open windows are flushed at the end of a partition or
    when their number reaches `max_open_windows`. The least full are rechunked to keep padding within `max_padding` as a
    fraction of the tokens, plus one final short sequence. With `max_padding=math.inf`, a document that fits in one
    sequence is never split.

    `ids` holds the piece's token ids as little-endian unsigned 32-bit integers. `padded_length` is the sequence length
    if that is a power of two, and `capacity` otherwise. Sequence ids are unique but not consecutive.

    Null or empty text produces only the EOS token. Every row is packed, including duplicates and rows with a null
    `doc_id`. Other columns are ignored, and empty input returns no rows.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, TokenIdEncoder, tokenizer_path)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        windows = _windows(
            _tokenize_documents(batches, get_encoder(), eos_token_id),
            capacity,
            max_padding,
            max_open_windows,
        )
        indexed_windows = zip(count(), windows)
        while window_batch := list(islice(indexed_windows, _SEQUENCES_PER_BATCH)):
            yield _build_piece_columns(window_batch, capacity)

    # Sort within each partition so that a retried task produces the same sequences.
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    pieces = map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, PIECE_SCHEMA
    )
    return pieces.withColumn(
        "sequence_id",
        F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("sequence_id"),
    )


def _tokenize_documents(
    batches: Batches, encoder: TokenIdEncoder, eos_token_id: int
) -> Iterator[Piece]:
    eos = np.array([eos_token_id], "<u4")
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        encoded = encoder.encode(batch["text"])
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            token_ids = np.concatenate([encoded[row], eos], dtype="<u4")
            yield Piece(doc_id, len(token_ids), 0, token_ids)


def _windows(
    documents: Iterator[Piece], capacity: int, max_padding: float, max_open_windows: int
) -> Iterator[Window]:
    packer = SumOfSquaresPacker(capacity)
    for document in documents:
        yield from packer.place(document)
        if packer.open_windows >= max_open_windows:
            yield from packer.close(max_padding)
    yield from packer.close(max_padding)


def _build_piece_columns(windows: list[tuple[int, Window]], capacity: int) -> Columns:
    rows = []
    for sequence_id, window in windows:
        *offsets, sequence_length = counts_to_offsets(
            [len(piece.ids) for piece in window]
        ).tolist()
        padded_length = (
            sequence_length if sequence_length.bit_count() == 1 else capacity
        )
        rows += [
            (
                piece.doc_id,
                piece.start,
                len(piece.ids),
                piece.doc_tokens,
                sequence_id,
                offset,
                padded_length,
                piece.ids.tobytes(),
            )
            for piece, offset in zip(window, offsets)
        ]
    return list(zip(*rows))
