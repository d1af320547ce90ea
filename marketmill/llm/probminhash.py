"""Weighted word shingles, ProbMinHash signatures, and the probability Jaccard similarity that the signatures estimate.

See Ertl, "ProbMinHash" (TKDE 2020), and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions" (2018). When no shingle repeats, probability Jaccard equals standard Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from marketmill.llm.words import Ragged, hash_lowercase_words, concat_ranges, mix64

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Bags:
    """Each text's distinct shingle hashes in ascending order (`shingles`) and their relative frequencies (`shares`)."""

    shingles: Ragged
    shares: Ragged

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build shingles of `shingle_size` lowercased words. A shorter or empty text produces a single shingle."""
        words = hash_lowercase_words(texts)
        padded = Ragged.of(
            np.zeros(len(words.values) + shingle_size * len(words), np.uint64),
            words.lengths + shingle_size,
        )
        padded.values[concat_ranges(padded.offsets[:-1], words.lengths)] = words.values
        hashes = np.zeros(len(padded.values) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes = (
                hashes * _GOLDEN_RATIO_64 + padded.values[offset : offset + len(hashes)]
            )
        shingle_counts = np.maximum(words.lengths - shingle_size + 1, 1)
        all_shingles = Ragged.of(
            mix64(hashes[concat_ranges(padded.offsets[:-1], shingle_counts)]),
            shingle_counts,
        )
        for text_idx in range(len(all_shingles)):
            all_shingles[text_idx].sort()

        is_first = all_shingles.values != np.roll(all_shingles.values, 1)
        is_first[all_shingles.offsets[:-1]] = True
        shingles = all_shingles.where(is_first)
        frequencies = np.diff(np.flatnonzero(is_first), append=len(is_first))
        return cls(
            shingles,
            Ragged(
                frequencies / np.repeat(shingle_counts, shingles.lengths),
                shingles.offsets,
            ),
        )

    def fingerprints(self) -> list[bytes]:
        """Return a 16-byte fingerprint per text. Texts with a similarity of 1 have the same fingerprint."""
        return [
            xxhash.xxh3_128_digest(
                self.shingles[text_idx].tobytes() + self.shares[text_idx].tobytes()
            )
            for text_idx in range(len(self.shingles))
        ]

    def signatures(self, num_registers: int) -> np.ndarray:
        """Return, for each text and register, a 16-bit hash of the shingle with the earliest arrival time.

        Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a random
        register. A shingle is pruned once its arrival time passes the maximum over its text's registers, since it can
        no longer update any of them.
        """
        num_texts = len(self.shingles)
        min_times = np.full(num_texts * num_registers, np.inf)
        min_shingles = np.zeros(num_texts * num_registers, np.uint64)
        text_idx = self.shingles.rows
        shingles = self.shingles.values
        rates = self.shares.values
        elapsed, num_arrivals = np.zeros(len(shingles)), 0
        while len(shingles):
            arrival_idx = np.arange(
                num_arrivals + 1,
                num_arrivals + max(num_arrivals // 2, 1) + 1,
                dtype=np.uint64,
            )
            random_bits = mix64(
                shingles + _GOLDEN_RATIO_64 * arrival_idx[:, None]
            ).view(np.int64)
            unscaled_times = elapsed - np.log(
                ((random_bits & 2**40 - 1) + 0.5) / 2**40
            ).cumsum(axis=0)
            arrival_times = (unscaled_times / rates).ravel()
            register_idx = (
                text_idx * num_registers
                + ((random_bits >> 40 & 2**24 - 1) * num_registers >> 24)
            ).ravel()
            np.minimum.at(min_times, register_idx, arrival_times)
            min_idx = np.flatnonzero(arrival_times == min_times[register_idx])
            min_shingles[register_idx[min_idx]] = shingles[min_idx % len(shingles)]

            active = np.flatnonzero(
                arrival_times[-len(shingles) :]
                < min_times.reshape(num_texts, num_registers).max(axis=1)[text_idx]
            )
            text_idx = text_idx[active]
            shingles = shingles[active]
            rates = rates[active]
            elapsed = unscaled_times[-1, active]
            num_arrivals += len(arrival_idx)
        return mix64(
            min_shingles.reshape(num_texts, num_registers)
            + np.arange(num_registers, dtype=np.uint64)
        ).astype(np.uint16)

    def similarity(self, left: int, right: int) -> float:
        """Compute exact probability Jaccard similarity: sum 1 / sum_j max(xj/xi, yj/yi) over shared shingles i."""
        _, left_idx, right_idx = np.intersect1d(
            self.shingles[left], self.shingles[right], True, return_indices=True
        )
        x = self.shares[left][left_idx]
        y = self.shares[right][right_idx]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # Sorted by x / y, the y term is the maximum up to each shingle and the x term after it. Shingles unique to one
        # text contribute to that text's term.
        return float(
            (1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)).sum()
        )

    def ceilings(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of texts whose similarity to another could reach `threshold`, and their pairwise upper bounds.

        If two texts share fractions a and b of their weight, their similarity is at most 1 / (1/a + 1/b - 1).
        """
        _, col_idx, doc_frequencies = np.unique(
            self.shingles.values, return_inverse=True, return_counts=True
        )
        text_idx = self.shingles.rows
        is_shared = doc_frequencies[col_idx] > 1
        is_candidate = (
            np.bincount(text_idx, self.shares.values * is_shared) >= threshold
        )
        candidates = np.flatnonzero(is_candidate)
        mask = is_shared & is_candidate[text_idx]
        row_idx = np.searchsorted(candidates, text_idx[mask])
        shingle_weights = self.shares.values[mask]
        columns, col_idx = np.unique(col_idx[mask], return_inverse=True)

        overlap = np.full((len(candidates), len(candidates)), 1e-9)
        for start in range(0, len(columns), _COLUMN_BATCH_SIZE):
            in_batch = col_idx // _COLUMN_BATCH_SIZE == start // _COLUMN_BATCH_SIZE
            weights = np.zeros(
                (len(candidates), min(_COLUMN_BATCH_SIZE, len(columns) - start))
            )
            weights[row_idx[in_batch], col_idx[in_batch] - start] = shingle_weights[
                in_batch
            ]
            overlap += weights @ np.sign(weights).T
        return candidates, 1 / (1 / overlap + 1 / overlap.T - 1)
