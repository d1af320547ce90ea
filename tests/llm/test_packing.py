import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketmill.llm.encoders import TokenIdEncoder, get_tokenizer_path
from marketmill.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from marketmill.llm.queries import PACKING_TOKENIZER
from tests.llm.corpora import (
    make_documents,
    get_executed_plan,
    prose,
    with_edge_case_rows,
)

FRAGMENTS = [
    "it",
    "'S",
    " ",
    "\n",
    "\v",
    "\x1c",
    "\xa0",
    "\u0301",
    "ΟΣ",
    "İ",
    "12",
    ".",
    ",",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    with open(get_tokenizer_path(request.param), "rb") as file:
        return TokenIdEncoder(file.read()), Tokenizer.from_file(file.name)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoded = encoders[0].encode(pa.array(texts))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [encoded[i].tolist() for i in range(len(texts))] == expected


def test_each_placement_minimizes_sum_of_squares():
    packer = SumOfSquaresPacker(20)
    rng = random.Random(3)

    def compute_placement_cost(level, size):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for _ in range(1500):
        size = rng.randint(1, 20)
        candidates = [
            level for level in range(21 - size) if not level or packer.counts[level]
        ]
        assert packer.best_level(size) == min(
            candidates, key=lambda level: (compute_placement_cost(level, size), -level)
        )
        list(packer.place(Piece(1, size, 0, np.zeros(size))))


@pytest.mark.parametrize(
    "settings", [{}, {"max_open_windows": 40}, {"max_padding": math.inf}]
)
def test_packs_each_token_exactly_once_into_contiguous_sequences(spark, settings):
    rows = with_edge_case_rows(
        [prose(i * 7 % 90, i) for i in range(700)] + [prose(20_000, "long")]
    )
    path = get_tokenizer_path(PACKING_TOKENIZER)
    packed = pack_documents(make_documents(spark, rows), path, capacity=256, **settings)
    pieces = packed.collect()
    tokenizer = Tokenizer.from_file(path)
    assert "Exchange" not in get_executed_plan(packed)

    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }
    placement_counts = Counter()
    sequences = defaultdict(list)
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id]) and piece.length > 0
        assert (
            np.frombuffer(piece.ids, "<u4").tolist()
            == token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        placement_counts.update(
            (piece.doc_id, piece.start + i) for i in range(piece.length)
        )
        sequences[piece.sequence_id, piece.padded_length] += range(
            piece.offset, piece.offset + piece.length
        )
    assert placement_counts == Counter(
        (doc_id, i) for doc_id, _ in rows for i in range(len(token_ids[doc_id]))
    )
    for (_, padded_length), offsets in sequences.items():
        assert (
            sorted(offsets) == list(range(len(offsets)))
            and len(offsets) <= padded_length
        )
        assert padded_length == (
            len(offsets) if math.log2(len(offsets)).is_integer() else 256
        )

    short_doc_splits = sum(
        piece.start > 0 and piece.doc_tokens <= 256 for piece in pieces
    )
    if "max_padding" in settings:
        assert short_doc_splits == 0
    else:
        assert (
            256 * len(sequences) < 1.015 * placement_counts.total()
            and short_doc_splits < len(rows) / 4
        )


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            make_documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER)
        ).collect()
        == []
    )
