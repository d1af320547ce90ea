"""Test the pipeline on a synthetic corpus and the registered queries on the generated tables."""

import hashlib
import html
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketmill.llm import queries
from marketmill.llm.encoders import get_tokenizer_path
from tests.llm import test_near_dedup, test_pii, test_secret_scan, test_suffix_dedup
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    replace_random_words,
    prose,
    table,
)
from tests.llm.test_decontamination import BENCHMARK_ITEMS, find_out_of_vocabulary_words
from tests.llm.test_quality import JUNK_GENERATORS


def write_tables(spark, output_dir, docs, labels, benchmark_items):
    make_documents(spark, docs).write.parquet(f"{output_dir}/documents.parquet")
    table(spark, labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(spark, benchmark_items, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    return lambda text: np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    return sample_dir("sf0.001")


def read(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(
                Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def test_pipeline_applies_every_stage(spark, tmp_path, ids_of):
    clean_docs = {i: prose(120, i) for i in range(60)}
    junk_docs = {i: JUNK_GENERATORS[i % 3](i) for i in range(100, 145)}
    benchmark_item = prose(30, "item")
    extra_docs = [
        (0, clean_docs[0]),
        (200, clean_docs[1]),
        (201, replace_random_words(clean_docs[2], 1, 1)),
        (202, f"{prose(60, 'a')} {benchmark_item}"),
        (203, f"{prose(120, 'b')} password=madeup123"),
        (None, prose(120, "no id")),
    ]
    labels = [(i, int(i in clean_docs)) for i in (*clean_docs, *junk_docs)]
    input_dir = write_tables(
        spark,
        tmp_path,
        [*clean_docs.items(), *junk_docs.items(), *extra_docs],
        labels,
        [(1, benchmark_item)],
    )

    packed = {}
    for chunk in corpus_pipeline.run(spark, input_dir).orderBy("start").collect():
        packed[chunk.doc_id] = packed.get(chunk.doc_id, b"") + chunk.ids
    expected = clean_docs | {
        203: f"{prose(120, 'b')} [SECRET]",
        None: prose(120, "no id"),
    }
    assert packed == {doc_id: ids_of(text) for doc_id, text in expected.items()}


def test_quality_model_trains_on_all_labels_except_holdout(spark, tmp_path):
    ids = range(18_000)
    docs = make_documents(spark, [(i, prose(3, i)) for i in ids])
    model = queries.build_quality_model(
        docs, write_tables(spark, tmp_path, [], [(i, i % 2) for i in ids], [])
    )
    assert model.examples == sum(zlib.crc32(b"%d" % i) % 4 != 2 for i in ids)


def test_decontamination_trains_on_all_input_documents(spark, tmp_path, monkeypatch):
    words = [f"only{i}" for i in range(800)]
    docs = make_documents(
        spark, [(i, f"{prose(30, i)} {word}") for i, word in enumerate(words)]
    )
    input_dir = write_tables(spark, tmp_path, [], [], enumerate(BENCHMARK_ITEMS))
    oov_words = find_out_of_vocabulary_words(
        monkeypatch,
        lambda: corpus_pipeline.decontaminate(spark, docs, input_dir),
        words,
    )
    assert oov_words == []


@pytest.mark.parametrize(
    "docs, packed",
    [([], []), ([(1, None), (2, ""), (None, None)], [(1, 1), (None, 1)])],
)
def test_handles_empty_tables_and_texts(spark, tmp_path, docs, packed):
    chunks_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, [], []))
    assert to_multiset(chunks_df.select("doc_id", "length").collect()) == to_multiset(
        packed
    )


@pytest.mark.parametrize(
    "query, find, kinds, order",
    [
        (
            queries.secret_findings,
            test_secret_scan.by_the_rules,
            ("assign", "access", "hex"),
            lambda span: span[0],
        ),
        (
            queries.personal_data_findings,
            test_pii.by_the_rules,
            ("email", "ip", "card", "phone"),
            lambda span: 0,
        ),
    ],
)
def test_findings_match_reference_regexes(spark, sample_dir, query, find, kinds, order):
    expected = []
    for doc_id, text in read(sample_dir("sf0.01"), "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for start, end, kind in sorted(find(text), key=order)
        )
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, kinds),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert to_multiset(query(spark, sample_dir("sf0.01")).collect()) == to_multiset(
        expected
    )


def test_quality_scores_on_held_out_labels(spark, sample_dir):
    labels = dict(read(sample_dir("sf0.01"), "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, sample_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.95


def test_packed_sequences(spark, data_dir, ids_of):
    ids = {
        doc_id: ids_of(text)
        for doc_id, text in read(data_dir, "documents", "doc_id", "text")
    }
    chunks = queries.packed_sequences(spark, data_dir).collect()
    assert 4 * sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    assert all(
        c.ids_crc32 == zlib.crc32(ids[c.doc_id][4 * c.start : 4 * (c.start + c.length)])
        for c in chunks
    )


def test_page_main_text(spark, data_dir):
    expected = []
    for page_id, url, page_html in read(data_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(
        queries.page_main_text(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_repeated_substrings(spark, data_dir):
    reference_rows = test_suffix_dedup.brute_force_remove_repeats(
        read(data_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (i, n, n - len(deduped), n_spans, hashlib.sha256(deduped).hexdigest())
        for i, n, n_spans, deduped in reference_rows
    ]
    assert to_multiset(
        queries.repeated_substrings(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_near_duplicate_groups(spark, data_dir):
    expected = test_near_dedup.brute_force_groups(
        read(data_dir, "documents", "doc_id", "text")
    )
    assert {
        row.doc_id: row.group_id
        for row in queries.near_duplicate_groups(spark, data_dir).collect()
    } == expected


def test_benchmark_contamination(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    docs = read(sample_dir("sf0.01"), "documents", "doc_id", "text")
    benchmark_ngrams = set().union(
        *[
            extract_ngrams(text)
            for (text,) in read(sample_dir("sf0.01"), "benchmark", "text")
        ]
    )
    report_df = queries.benchmark_contamination(spark, sample_dir("sf0.01")).select(
        "doc_id", "contaminated"
    )
    assert dict(report_df.collect()) == {
        doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for doc_id, text in docs
    }
