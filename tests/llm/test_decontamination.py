import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketmill.llm import decontamination, latent_space
from marketmill.llm.decontamination import (
    LeakDetectionConfig,
    compute_lcs_lengths,
    contamination_report,
    drop_contaminated,
    find_leaks,
    has_common_ngram,
    build_match_masks,
)
from marketmill.llm.words import hash_normalized_words
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    replace_random_words,
    prose,
    table,
    with_edge_case_rows,
)

# All questions and answers are synthetic test data.
BENCHMARK_ITEMS = [
    prose(length, f"item {i}")
    for i, length in enumerate([8, 10, 15, 20, 30, 45, 60, 200] * 10)
]


def make_benchmark(spark, texts):
    return table(spark, enumerate(texts), item_id=pa.int64(), text=pa.string())


def wrap_in_prose(passage, seed):
    rng = random.Random(seed)
    return f"{prose(rng.randrange(150), f'{seed} before')} {passage} {prose(rng.randrange(150), f'{seed} after')}"


@settings(deadline=None)
@given(
    st.lists(st.integers(2, 5), min_size=3, max_size=90),
    st.lists(st.integers(2, 5), min_size=64, max_size=64),
)
def test_bit_parallel_lcs_and_ngram_checks_match_naive_versions(span, section):
    lengths = [0] * 65
    for word in span:
        prev_lengths = lengths[:]
        for j, section_word in enumerate(section):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if word == section_word
                else max(lengths[j], prev_lengths[j + 1])
            )
    masks = build_match_masks(np.array([span]), np.array([section]))
    assert compute_lcs_lengths(masks)[0] == lengths[-1]
    assert has_common_ngram(masks, 3)[0] == any(
        bytes(span[i : i + 3]) in bytes(section) for i in range(len(span) - 2)
    )


def test_randomized_svd_finds_top_singular_vectors(spark):
    topics = [[f"t{topic}w{word}" for word in range(8)] for topic in range(3)]
    texts = [" ".join(random.Random(i).choices(topics[i % 3], k=48)) for i in range(60)]
    docs = make_documents(spark, enumerate(texts)).select(
        "text", F.lit(1.0).alias("weight")
    )
    idf = latent_space.compute_idf(docs)
    passages = latent_space.Passages.of(hash_normalized_words(pa.array(texts)))
    terms = np.unique(passages.strides)
    matrix = passages.sums(
        (np.arange(latent_space.NUM_FEATURES)[:, None] == terms) * idf[:, None]
    )
    exact = matrix @ np.linalg.svd(matrix, full_matrices=False)[2][:3].T
    approx = passages.sums(latent_space.fit_latent_space(docs, idf, 3).term_vectors)
    assert approx @ approx.T == pytest.approx(exact @ exact.T, abs=0.01)


def find_out_of_vocabulary_words(monkeypatch, run_search, words):
    """Return the words with a zero vector in the latent space. `run_search` must fit exactly one space."""

    def fit_spy(*args, **kwargs):
        spaces.append(latent_space.fit_latent_space(*args, **kwargs))
        return spaces[-1]

    spaces = []
    monkeypatch.setattr(decontamination, "fit_latent_space", fit_spy)
    run_search()
    (space,) = spaces
    vectors = space.embed(
        latent_space.Passages.of(hash_normalized_words(pa.array(words)))
    )
    return [word for word, vector in zip(words, vectors) if not vector.any()]


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    words = [f"only{i}" for i in range(1_500)]
    docs = make_documents(
        spark,
        [
            (i if i % 10 else None, f"{prose(30, i)} {word}")
            for i, word in enumerate(words)
        ],
    )
    assert (
        find_out_of_vocabulary_words(
            monkeypatch,
            lambda: find_leaks(docs, make_benchmark(spark, BENCHMARK_ITEMS)),
            words,
        )
        == []
    )


def test_sketch_preserves_idf_and_approximates_gram_matrix_regardless_of_partitioning(
    spark,
):
    texts = [
        " ".join(
            random.Random(i).choices([f"t{i % 3}w{word}" for word in range(8)], k=48)
        )
        for i in range(900)
    ]
    docs = make_documents(spark, enumerate(texts)).select(
        "text", F.xxhash64("doc_id").alias("seed")
    )
    sketch, partitioned_sketch = (
        latent_space.sketch_corpus(docs.repartition(partitions))
        for partitions in (1, 4)
    )
    assert sorted(sketch.rows.collect()) == sorted(partitioned_sketch.rows.collect())
    assert (
        latent_space.compute_idf(docs.limit(0), sketch)
        == latent_space.compute_idf(docs)
    ).all()

    passages = latent_space.Passages.of(hash_normalized_words(pa.array(texts)))
    terms = np.unique(passages.strides)[1:]
    exact = passages.sums(
        np.float32(np.arange(latent_space.NUM_FEATURES)[:, None] == terms)
    )
    approx = np.array(
        [
            counts[terms]
            for _, counts in latent_space._deserialize_sparse_rows(
                sketch.rows.toArrow().to_batches()
            )
        ]
    )
    assert np.linalg.norm(approx.T @ approx - exact.T @ exact) < 0.2 * np.linalg.norm(
        exact.T @ exact
    )


def test_flags_copied_items_but_not_clean_documents(spark):
    copied = [
        wrap_in_prose(item.upper().replace(" ", ",\n", 3), i)
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    excerpt = wrap_in_prose(" ".join(BENCHMARK_ITEMS[7].split()[90:120]), "excerpt")
    trailing_leak = f"{prose(200_000, 'long')} {BENCHMARK_ITEMS[2]}"
    clean = [prose(300, i) for i in range(150)] + [
        wrap_in_prose(" ".join(BENCHMARK_ITEMS[6].split()[:6]), 1),
        "too short",
    ]
    rows = with_edge_case_rows([*copied, excerpt, trailing_leak, *clean])
    report = contamination_report(
        make_documents(spark, rows),
        make_benchmark(spark, [*BENCHMARK_ITEMS, None, "", "too short"]),
    )
    leaked = {**{i: i for i in range(80)}, 80: 7, 81: 2}
    expected = [
        (doc_id, doc_id in leaked, int(doc_id in leaked), leaked.get(doc_id))
        for doc_id, _ in rows
    ]
    assert to_multiset(
        report.select("doc_id", "contaminated", "n_items", "item_id").collect()
    ) == to_multiset(expected)


def test_blocked_search_paraphrase_recall_is_close_to_exhaustive_search(spark):
    texts = [
        wrap_in_prose(replace_random_words(item, len(item.split()) // 4, i), i)
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    docs = make_documents(spark, enumerate(texts))
    items = make_benchmark(spark, BENCHMARK_ITEMS)
    actual, exhaustive = (
        set(find_leaks(docs, items, config).select("doc_id", "item_id").collect())
        for config in (
            LeakDetectionConfig(block_bytes=16_000),
            LeakDetectionConfig(min_cosine=-9, min_overlap=0),
        )
    )
    assert (
        actual <= exhaustive
        and len(actual) >= 0.9 * len(exhaustive)
        and len(exhaustive) >= 75
    )
    assert all(doc_id == item_id for doc_id, item_id in exhaustive)


def test_detects_exact_ngram_matches_regardless_of_cosine_similarity(spark):
    tokens = BENCHMARK_ITEMS[7].split()
    items = [*BENCHMARK_ITEMS[:8], f"{prose(5, 'opening')} {' '.join(tokens[50:70])}"]
    ngrams = [
        " ".join(tokens[start : start + length])
        for length in (12, 13)
        for start in range(len(tokens) - length + 1)
    ]
    halves = [" ".join(tokens[:7]), " ".join(tokens[7:14])]
    texts = [
        *(wrap_in_prose(passage, i) for i, passage in enumerate([*ngrams, *items])),
        "",
        *halves,
        *items,
    ]
    expected = [
        (doc_id, item_id)
        for item_id, item in enumerate(map(str.split, items))
        for doc_id, text in enumerate(texts)
        if any(
            f" {' '.join(item[i : i + 13])} " in f" {text} "
            for i in range(max(len(item) - 12, 1))
        )
    ]
    leaks = find_leaks(
        make_documents(spark, enumerate(texts)),
        make_benchmark(spark, items),
        LeakDetectionConfig(min_cosine=9),
    )
    assert to_multiset(leaks.select("doc_id", "item_id").collect()) == to_multiset(
        expected
    )


def test_detects_excerpts_and_paraphrases_of_large_benchmark(spark):
    items = [prose(60, f"many {i}") for i in range(2000)]
    excerpts = [
        " ".join(item.split()[i % 48 :][:13]) for i, item in enumerate(items[:200])
    ]
    paraphrases = [
        replace_random_words(item, 17, i) for i, item in enumerate(items[200:400])
    ]
    docs = make_documents(
        spark,
        [
            (i, wrap_in_prose(text, i))
            for i, text in enumerate([*excerpts, *paraphrases])
        ],
    )
    leaks = find_leaks(docs, make_benchmark(spark, items))
    assert sorted(leaks.select("doc_id", "item_id").collect()) == [
        (i, i) for i in range(400)
    ]


def test_drops_loose_paraphrase_only_when_answer_is_present(spark):
    question = prose(48, "question")
    answer = "the forty second parallel"
    paraphrase = " ".join(
        "other" if i % 3 == 0 else word for i, word in enumerate(question.split())
    )
    items = table(
        spark,
        [(None, question, answer)],
        item_id=pa.int64(),
        text=pa.string(),
        answer=pa.string(),
    )
    clean_rows = with_edge_case_rows([wrap_in_prose(paraphrase, 1)])
    docs = make_documents(
        spark,
        [
            *clean_rows,
            (1, wrap_in_prose(f"{paraphrase}? {answer}.", 2)),
            (None, question),
        ],
    )
    result = drop_contaminated(docs, items)
    assert result.dtypes == docs.dtypes and to_multiset(
        result.select("doc_id", "text").collect()
    ) == to_multiset(clean_rows)


def test_matches_short_questions_with_answers_and_logs_skipped_item_count(
    spark, caplog
):
    lengths = [(7, 40), (7, 1), (3, 6), (4, 3)]
    rows = [
        (i, prose(question_len, (i, "q")), prose(answer_len, (i, "a")))
        for i, (question_len, answer_len) in enumerate(lengths)
    ]
    items = table(
        spark,
        [*rows, (4, "too short", None)],
        item_id=pa.int64(),
        text=pa.string(),
        answer=pa.string(),
    )
    texts = [
        template.format(*row[1:])
        for template in ("{}? {}.", "Question: {}? Answer: {}.", "{}?")
        for row in rows
    ]
    leaks = find_leaks(
        make_documents(
            spark, [(i, wrap_in_prose(text, i)) for i, text in enumerate(texts)]
        ),
        items,
    )
    assert sorted(leaks.select("doc_id", "item_id", "has_answer").collect()) == [
        (doc_id, doc_id % 4, True) for doc_id in (0, 1, 2, 4, 5, 6)
    ]
    assert (
        "Benchmark items too short to search for (under 8 words): 2" in caplog.messages
    )


def test_detects_cjk_items_without_whitespace(spark):
    def make_cjk_text(count, seed):
        return "".join(
            map(chr, random.Random(str(seed)).choices(range(0x4E00, 0x5600), k=count))
        )

    items = [make_cjk_text(length, f"item {length}") for length in (12, 30, 80)]
    contaminated = [
        make_cjk_text(200, (i, "before")) + item + make_cjk_text(200, (i, "after"))
        for i, item in enumerate(items)
    ]
    docs = make_documents(
        spark, enumerate([*contaminated, *(make_cjk_text(400, i) for i in range(50))])
    )
    leaks = find_leaks(docs, make_benchmark(spark, items))
    assert sorted(leaks.select("doc_id", "item_id").collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_handles_empty_inputs(spark):
    assert (
        contamination_report(
            make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS[:1])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, [(1, BENCHMARK_ITEMS[0])]), make_benchmark(spark, [])
        ).count()
        == 1
    )
