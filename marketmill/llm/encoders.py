"""Wrappers for public tokenizers, loaded once per Python worker from a broadcast tokenizer file."""

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from marketmill.llm.words import Ragged, index_words

Encoder = TypeVar("Encoder")

# Standard byte-level BPE pre-tokenization pattern. Alternatives without lookahead are grouped for faster matching.
SPLIT_PATTERN = (
    r"(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$)|\s+(?!\S)|\s"
)

_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]+")
_MAX_WHITESPACE_RUN = 100_000


def get_tokenizer_path(filename: str) -> str:
    """Return the path to a file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def broadcast_encoder(
    spark: SparkSession, encoder_factory: Callable[[bytes], Encoder], path: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return an encoder getter for use in tasks. Only the driver needs the file."""
    with open(path, "rb") as file:
        broadcast_file = spark.sparkContext.broadcast(
            _CachedEncoderFile(encoder_factory, file.read())
        )
    return lambda: broadcast_file.value.encoder


@dataclass
class _CachedEncoderFile(Generic[Encoder]):
    """Caches the encoder for as long as a worker retains the broadcast, that is, until it starts another job."""

    kind: Callable[[bytes], Encoder]
    content: bytes

    @cached_property
    def encoder(self) -> Encoder:
        return self.kind(self.content)


class TokenIdEncoder:
    """Encodes text to token ids using a `tokenizers` JSON file, without adding special tokens.

    A tokenizer that uses an end-of-word suffix and discards whitespace encodes a word the same way in any context,
    including before a period or comma. For these tokenizers, each distinct word is encoded once and cached, which is
    several times faster and produces the same ids.
    """

    REMEMBERED_WORDS = 500_000
    _WORDS_A_CALL = 500

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = Ragged.of(np.uint32([]), [])
        probe = " It's 42,\tor\n\nso,  they\r\nsay.\v\f. "
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self._by_word = has_word_suffix and self._encode_words(pa.array([probe]))[
            0
        ].tolist() == self._ids(probe)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the uint32 token ids of each text."""
        if self._by_word:
            return self._encode_words(texts)
        return Ragged.joined(
            [
                Ragged.of(np.uint32(ids), [len(ids)])
                for ids in map(self._ids, texts.to_pylist())
            ]
        )

    def _encode_words(self, texts: pa.Array) -> Ragged:
        vocabulary, words = index_words(pc.ascii_split_whitespace(texts))
        pretokenized = pc.replace_substring_regex(
            vocabulary, "([a-z])([.,])$", r"\1 \2"
        )
        distinct_parts, parts = index_words(pc.ascii_split_whitespace(pretokenized))
        cache_idx = (
            pc.index_in(distinct_parts, self._known_words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        uncached = distinct_parts.filter(cache_idx < 0).cast(pa.large_string())
        cache_idx[cache_idx < 0] = len(self._known_words) + np.arange(len(uncached))
        batches = (
            uncached[start : start + self._WORDS_A_CALL]
            for start in range(0, len(uncached), self._WORDS_A_CALL)
        )
        ids = Ragged.joined([self._known_ids, *map(self._ids_of_words, batches)])

        # Cap the cache by keeping the words seen first, as they are the most likely to be frequent.
        self._known_words = pa.concat_arrays([self._known_words, uncached])[
            : self.REMEMBERED_WORDS
        ]
        offsets = ids.offsets[: self.REMEMBERED_WORDS + 1]
        self._known_ids = Ragged(ids.values[: offsets[-1]], offsets)
        return words.expand(parts.lookup(cache_idx).expand(ids))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, words: pa.Array) -> Ragged:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        return Ragged.of(
            np.uint32(encoding.ids),
            np.bincount(np.int64(encoding.word_ids), minlength=len(words)),
        )


class OffsetEncoder:
    """Byte-level BPE encoder that loads a `tiktoken` rank file and returns each token's character offsets."""

    def __init__(self, rank_file: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. A token covering part of a character spans all of it."""
        ids = np.concatenate(
            [
                self._encoding.encode_to_numpy(part, disallowed_special=())
                for part in _parts(text)
            ]
        )
        ends = np.cumsum(self._token_bytes[ids])
        starts = ends - self._token_bytes[ids]
        if text.isascii():
            return starts, ends
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return cumulative_chars[starts] - 1, cumulative_chars[ends - 1]


def _parts(text: str) -> list[str]:
    """Split the text before the last character of each very long whitespace run, where `SPLIT_PATTERN` also splits.

    The pattern's lookahead would otherwise overflow the regex engine's stack on such a run.
    """
    if len(text) < _MAX_WHITESPACE_RUN:
        return [text]
    split_points = [
        run.end() - 1
        for run in _WHITESPACE_PATTERN.finditer(text)
        if len(run[0]) >= _MAX_WHITESPACE_RUN and run.end() < len(text)
    ]
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]
