import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketmill.llm.encoders import OffsetEncoder, get_tokenizer_path
from marketmill.llm.queries import COUNTING_TOKENIZER
from marketmill.llm.runtime import whole_text
from marketmill.llm.token_counts import (
    count_tokens_by_section,
    join_fields,
    find_sentence_spans,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    prose,
    table,
    with_edge_case_rows,
)

SECTIONS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)


@pytest.fixture(scope="module")
def token_characters():
    """Return a function listing each token's character indices, using a reference library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True

    def get_char_indices(text):
        byte_to_char = iter(
            [i for i, character in enumerate(text) for _ in character.encode()]
        )
        tokens = tokenizer.encode(text, add_special_tokens=False).tokens
        return [sorted({next(byte_to_char) for _ in token}) for token in tokens]

    return get_char_indices


def count(docs, sections, rule="majority"):
    return count_tokens_by_section(
        docs, sections, get_tokenizer_path(COUNTING_TOKENIZER), rule
    )


@pytest.mark.parametrize("rule", ["first", "last", "majority", "proportional"])
def test_attribution_rules_handle_overlaps_gaps_and_split_tokens(
    spark, token_characters, rule
):
    rng, rows, expected = random.Random(5), [], []
    for doc_id in range(60):
        text = f"{prose(rng.randrange(9), doc_id)} 😀漢  international's\n\n<|endoftext|> "[
            : rng.randrange(130)
        ]
        bounds = sorted(
            (start, start + rng.randrange(-1, 14))
            for start in rng.choices(range(-3, 99), k=doc_id % 14)
        )
        rows.append(
            (
                doc_id,
                text,
                [(None, 3, "open"), *[(*bound, "part") for bound in reversed(bounds)]],
            )
        )

        tokens, token_counts, crossing_counts = (
            token_characters(text),
            Counter(),
            Counter(),
        )
        for char_indices in tokens:
            char_sections = [
                next(
                    (n for n, (start, end) in enumerate(bounds) if start <= i < end),
                    None,
                )
                for i in char_indices
            ]
            sections_by_rule = {
                "first": char_sections[:1],
                "last": char_sections[-1:],
                "majority": [max(char_sections, key=char_sections.count)],
            }
            for section_id in (
                assigned_sections := sections_by_rule.get(rule, char_sections)
            ):
                token_counts[section_id] += 1 / len(assigned_sections)
            crossing_counts.update(
                set(char_sections) if len(set(char_sections)) > 1 else []
            )
        section_ids = {*range(len(bounds)), *token_counts, *crossing_counts} or {None}
        expected += [
            (
                doc_id,
                section,
                round(token_counts[section], 6),
                crossing_counts[section],
                len(tokens),
            )
            for section in section_ids
        ]

    docs = table(
        spark, rows, doc_id=pa.int64(), text=pa.string(), sections=SECTIONS_TYPE
    )
    result_df = count(docs, F.col("sections"), rule)
    actual_df = result_df.select(
        "doc_id", "section", F.round("n_tokens", 6), "n_crossing", "doc_tokens"
    )
    assert to_multiset(actual_df.collect()) == to_multiset(expected)


def test_sentence_spans_cover_text_and_counts_sum_to_document_total(
    spark, token_characters
):
    rows = with_edge_case_rows(
        [
            "One. Pi is 3.14!? Yes\n\nno end",
            " ".join(f"{prose(9, i)}." for i in range(6000)),
        ]
    )
    result = count(
        make_documents(spark, rows), find_sentence_spans(whole_text())
    ).collect()
    assert [rows[0][1][row.start : row.end] for row in result[:4]] == [
        "One. ",
        "Pi is 3.14!? ",
        "Yes\n\n",
        "no end",
    ]
    assert [tuple(row) for row in result if row.section is None] == [
        (i, *[None] * 4, 0, 0, 0) for i in (9000, 9001)
    ]
    for (doc_id, text), copies in Counter(rows).items():
        assert sum(
            row.n_tokens for row in result if row.doc_id == doc_id
        ) == copies * len(token_characters(text or ""))


def test_fields_are_concatenated_before_tokenization(spark):
    rows = [(1, "inter", "national"), (2, None, "word")]
    docs = join_fields(
        table(spark, rows, doc_id=pa.int64(), head=pa.string(), tail=pa.string()),
        ["head", "tail"],
        "",
    )
    result = (
        count(docs, F.col("sections"))
        .select("doc_id", "kind", "n_tokens", "n_crossing")
        .collect()
    )
    assert to_multiset(result) == to_multiset(
        [(1, "head", 0, 1), (1, "tail", 1, 1), (2, "head", 0, 0), (2, "tail", 1, 0)]
    )


def test_handles_long_whitespace_run():
    with open(get_tokenizer_path(COUNTING_TOKENIZER), "rb") as file:
        starts, ends = OffsetEncoder(file.read()).spans(" " * 1_100_000 + "word")
    assert (starts[-1], ends[-1]) == (1_099_999, 1_100_004)


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    assert (
        count(make_documents(spark, []), find_sentence_spans(whole_text())).collect()
        == []
    )
    with pytest.raises(ValueError, match="rule"):
        count(make_documents(spark, []), find_sentence_spans(whole_text()), "nearest")
