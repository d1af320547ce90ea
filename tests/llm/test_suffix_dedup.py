import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketmill.llm import suffix_dedup, suffix_runs
from marketmill.llm.suffix_dedup import AnchorConfig, remove_repeats
from marketmill.llm.suffix_runs import front_code, merge_runs, read_run
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    replace_random_words,
    prose,
    with_edge_case_rows,
)


def brute_force_remove_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), (b"\0" + duplicate_mask).count(b"\0\1"), deduped


def assert_matches_brute_force(spark, rows, window):
    result_df = remove_repeats(make_documents(spark, rows, 3), window).select(
        "doc_id", "n_bytes", F.size("removed"), "kept"
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_remove_repeats(rows, window)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab", max_size=24).map(str.encode), min_size=1), max_size=9
    )
)
def test_merge_runs_returns_sorted_strings_with_common_prefix_lengths(runs):
    encoded_runs = [
        front_code((string, b"+" + string) for string in sorted(run)) for run in runs
    ]
    strings = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
    assert list(merge_runs(list(map(read_run, encoded_runs)))) == [
        (n, s, b"+" + s) for n, s in zip(prefix_lengths, strings)
    ]


def test_common_prefix_is_compressed_and_skipped_in_comparisons(monkeypatch):
    runs = [
        front_code((b"x" * 300 + b"%04d" % n, b"") for n in range(first, 800, 8))
        for first in range(8)
    ]
    start_offsets = []
    compare = suffix_runs.common_prefix
    monkeypatch.setattr(
        suffix_runs,
        "common_prefix",
        lambda a, b, offset: start_offsets.append(offset) or compare(a, b, offset),
    )
    assert len(list(merge_runs(list(map(read_run, runs))))) == 800
    assert (
        max(map(len, runs)) < 1200
        and sum(offset < 300 for offset in start_offsets) == len(runs) - 1
    )


def test_removes_repeats_of_at_least_400_bytes(spark):
    passage = prose(200, "passage").encode("ascii", "ignore").decode()
    article = prose(900, "article")
    texts = [
        f"1{passage[:400]}1 {prose(50, 1)}",
        f"{prose(50, 2)} 2{passage[:400]}",
        f"3{passage[500:899]}3",
        f"4{passage[500:899]}4",
        article,
        replace_random_words(article, 12, 1),
        replace_random_words(article, 12, 2),
        "a" * 400,
        "b" * 401,
        "é😀 " * 2000,
        f"{prose(14_000, 'long')} {prose(80, 'inside')} {prose(14_000, 'longer')} {prose(80, 'inside')}",
        prose(40, "head"),
        prose(40, "tail"),
        prose(40, "head") + prose(40, "tail"),
    ]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), 400)


@pytest.mark.parametrize("window", [1, 16, 23])
def test_binary_alphabet_matches_brute_force_with_all_hot_keys_split(
    spark, monkeypatch, window
):
    monkeypatch.setattr(suffix_dedup, "MIN_HOT_SEGMENTS", 1)
    monkeypatch.setattr(suffix_dedup, "BUCKET_TEXT_BYTES", 200)
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(20 * window)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), window)


def test_hot_key_splitting_reduces_skew_from_shared_passage(spark):
    rows = [
        (i, f"{prose(70, i)} {prose(56, 'common')} {prose(70, -i - 1)}")
        for i in range(600)
    ]
    texts_df = make_documents(spark, rows).selectExpr(
        "doc_id AS row_id", "0L AS text_hash", "binary(text) AS text"
    )

    def get_max_group_size(config):
        builder = next(
            suffix_dedup._build_runs(texts_df.toArrow().to_batches(), config)
        )
        return max(
            Counter(
                core
                for core, _ in builder.segments.values()
                if core not in config.hot_cores
            ).values()
        )

    assert get_max_group_size(AnchorConfig(400)) > 500
    assert (
        get_max_group_size(
            suffix_dedup._with_hot_cores(texts_df, AnchorConfig(400), 30)
        )
        < 60
    )
    assert_matches_brute_force(spark, rows, 400)


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
