"""Represent the words in a batch of texts as NumPy arrays, so Python processes each distinct word only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, counts_to_offsets(lengths))

    @classmethod
    def joined(cls, parts: list["Ragged"]) -> "Ragged":
        """Concatenate the rows of several ragged arrays."""
        return cls.of(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.lengths for part in parts]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], counts_to_offsets(mask)[self.offsets])

    def lookup(self, table: np.ndarray) -> "Ragged":
        """Replace each value with its entry in a lookup table."""
        return Ragged(table[self.values], self.offsets)

    def expand(self, table: "Ragged") -> "Ragged":
        """Flat-map each value to the corresponding row of a lookup table."""
        lengths = table.lengths[self.values]
        return Ragged(
            table.values[concat_ranges(table.offsets[self.values], lengths)],
            counts_to_offsets(lengths)[self.offsets],
        )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `counts` with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = counts_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def index_words(split_texts: pa.ListArray) -> tuple[pa.Array, Ragged]:
    """Dictionary-encode split texts into a vocabulary and per-text word indices, dropping empty strings."""
    encoded = split_texts.flatten().dictionary_encode()
    word_ids = Ragged.of(
        encoded.indices.to_numpy(), split_texts.value_lengths().to_numpy()
    )
    empty_id = pc.index(encoded.dictionary, "").as_py()
    return encoded.dictionary, (
        word_ids if empty_id < 0 else word_ids.where(word_ids.values != empty_id)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_lowercase_words(texts: pa.Array) -> Ragged:
    """Split each text on whitespace and hash the lowercased words."""
    vocabulary, word_ids = index_words(pc.utf8_split_whitespace(texts))
    return word_ids.lookup(hash_strings(pc.utf8_lower(vocabulary)))


def hash_normalized_words(texts: pa.Array) -> Ragged:
    """Hash each text's alphanumeric tokens after NFKC normalization and lowercasing.

    Chinese and Japanese don't separate words with spaces, so each ideograph is treated as one word.
    """
    vocabulary, word_ids = index_words(pc.ascii_split_whitespace(texts))
    normalized = pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKC"))
    segmented = pc.replace_substring_regex(normalized, r"\p{Han}", r" \0 ")
    tokens, token_ids_by_word = index_words(
        pc.split_pattern_regex(segmented, r"[^\pL\pM\pN]+")
    )
    return word_ids.expand(token_ids_by_word.lookup(hash_strings(tokens)))
