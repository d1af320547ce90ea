from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from marketmill.llm.probminhash import Bags
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    replace_random_words,
    brute_force_components,
    prose,
    with_edge_case_rows,
    words,
)


def shingles(text, size=5):
    tokens = (text or "").lower().split()
    return Counter(
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
    )


def probability_jaccard(left, right):
    union = list(left | right)
    x, y = (np.array([bag[shingle] for shingle in union]) for bag in (left, right))
    weight_pairs = Counter(
        (left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return sum(
        count / np.maximum(x / x_i, y / y_i).sum()
        for (x_i, y_i), count in weight_pairs.items()
    )


def brute_force_groups(rows):
    bags = [(doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None]
    edges = [
        (left_id, right_id)
        for (left_id, x), (right_id, y) in combinations(bags, 2)
        if not x.keys().isdisjoint(y.keys())
        and probability_jaccard(x, y) >= 0.8 - 1e-12
    ]
    return brute_force_components([doc_id for doc_id, _ in bags], edges)


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=40), min_size=2, max_size=2))
def test_similarity_matches_probability_jaccard_and_respects_upper_bound(texts):
    bags = Bags.of(pa.array(texts), 2)
    expected = probability_jaccard(*[shingles(text, 2) for text in texts])
    assert bags.similarity(0, 1) == pytest.approx(expected)
    assert bags.ceilings(0)[1][0, 1] >= expected - 1e-9


def test_signatures_estimate_weighted_similarity_and_are_batch_independent():
    texts = [
        "a " * 90 + "b " * 10,
        "a " * 30 + "b " * 60 + "c " * 10,
        prose(300, 1),
        replace_random_words(prose(300, 1), 40, 2),
    ]
    bags = Bags.of(pa.array(texts), 1)
    signatures = bags.signatures(4096)
    for i, j in [(0, 1), (2, 3), (0, 2)]:
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            bags.similarity(i, j), abs=0.03
        )
    assert (Bags.of(pa.array(texts[2:3]), 1).signatures(4096) == signatures[2]).all()


@pytest.fixture(scope="module")
def rows():
    chain = [prose(200, "chain")]
    for step in range(6):
        chain.append(replace_random_words(chain[-1], 3, step))
    exactly_at_threshold = [
        " ".join(words(54, "edge")[:count]) for count in (54, 44, 35)
    ]
    around_threshold = [
        replace_random_words(prose(130, "crowd"), 1 + i % 3, i) for i in range(70)
    ]
    shared_prefix = [f"{prose(60, 'notice')} {prose(12 + i % 9, i)}" for i in range(50)]
    long_texts = [
        prose(30_000, "long"),
        replace_random_words(prose(30_000, "long"), 200, 1),
    ]
    short_texts = ["Two words", "two  WORDS", "two words more", "la " * 50, "la " * 80]
    return with_edge_case_rows(
        [
            *chain,
            *exactly_at_threshold,
            *around_threshold,
            *shared_prefix,
            *long_texts,
            *short_texts,
        ]
    )


@pytest.mark.parametrize("block_documents", [512, 8])
def test_groups_match_brute_force(spark, rows, block_documents):
    groups = brute_force_groups(rows)
    assert (
        groups[6] == 0
        and (groups[8], groups[9]) == (7, 9)
        and 1 < len({groups[i] for i in range(10, 80)}) < 60
    )
    result = find_near_duplicate_groups(
        make_documents(spark, rows), SimilarityConfig(block_documents=block_documents)
    )
    assert to_multiset(result.collect()) == to_multiset(
        (i, groups.get(i), groups.get(i) == i) for i, _ in rows
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    rows = with_edge_case_rows(
        [prose(200, 1), prose(200, 2), replace_random_words(prose(200, 1), 1, 1)]
    )
    docs = make_documents(spark, rows)
    docs = docs.select(*reversed(docs.columns))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = {
        (doc_id, text, "extra")
        for doc_id, text in rows
        if doc_id in (0, 1, 9000, 9003, None)
    }
    assert to_multiset(
        deduplicated.select("doc_id", "text", "root").collect()
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
