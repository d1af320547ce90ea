"""All credentials in these tests are fake."""

import random
import re
import string
from itertools import product

import pytest
from pyspark.sql import functions as F

from marketmill.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    redact_secrets,
    train_randomness_model,
)
from tests.llm.corpora import (
    make_documents,
    get_executed_plan,
    prose,
    with_edge_case_rows,
)

FRAGMENTS = [
    "PassWord",
    "token",
    "api_key",
    "APIKEY",
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
    "Q7" * 4,
    "af05" * 3,
    "é😀",
]

IDENTIFIERS = (
    "AbstractSingletonProxyFactoryBean getElementsByTagName max_connection_pool_size DEFAULT_RETRY_BACKOFF_MILLIS "
    "internationalization usr/local/share/applications Donaudampfschifffahrtsgesellschaft quarterly-report-2019-03 "
    "XMLHttpRequestUpload sha256_digest_length 4041894974608795 onClickOutsideHandler2 -------------------- "
    "123e4567-e89b-12d3-a456-426614174000"
)


def by_the_rules(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m, "assign")
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    matches += [
        (m, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [(m, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(*match.span(), kind) for match, kind in matches]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, with_edge_case_rows([prose(500, i) for i in range(200)])
    )
    return train_randomness_model(generate_training_samples(docs))


def test_rules_match_reference_regexes(spark, model):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(FRAGMENTS, [1] * 10 + [3, 3, 1], k=60)) for _ in range(300)
    ]
    rows = with_edge_case_rows(
        [*texts, "é token=abcdef " * 20_000, "f" * 300_000, "secret" + " " * 300_000]
    )
    findings_df = find_secrets(make_documents(spark, rows), model)
    assert [(row.doc_id, row.by_rule) for row in findings_df.collect()] == [
        (i, by_the_rules(text or "")) for i, text in rows
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(findings_df))


def test_distinguishes_unseen_random_tokens_from_identifiers(spark, model):
    rng = random.Random(4)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [
        alphanumeric,
        alphanumeric + "+/",
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabets[i % 4], k=rng.randint(28, 48)))
        for i in range(400)
    ]
    rows = enumerate(
        [
            *[f"é {key}." for key in keys],
            IDENTIFIERS,
            prose(3000, "joined").replace(" ba", "ba"),
        ]
    )
    findings = [
        row.by_model
        for row in find_secrets(make_documents(spark, rows), model).collect()
    ]
    assert sum(
        spans == [(2, 2 + len(key), "random")] for key, spans in zip(keys, findings)
    ) >= 0.93 * len(keys)
    assert [
        IDENTIFIERS[span.start : span.end] for span in findings[-2]
    ] == [] and findings[-1] == []


def test_training_samples_include_words_from_every_document(spark):
    words = [
        f"only{first}{second}"
        for first, second in product(string.ascii_lowercase, repeat=2)
    ]
    docs = make_documents(
        spark, [(i if i % 10 else None, word) for i, word in enumerate(words)]
    )
    tokens = generate_training_samples(docs).where(~F.col("is_random")).collect()
    assert set(words) <= {row.token[:6].lower() for row in tokens}


def test_code_vocabulary_weight_is_independent_of_corpus_size(spark):
    texts = [prose(30, i) for i in range(200)]
    small, large = (
        train_randomness_model(
            generate_training_samples(make_documents(spark, enumerate(texts * n)))
        )
        for n in (1, 7)
    )
    assert large.log_ratios == pytest.approx(small.log_ratios, abs=2e-4)


def test_redacts_only_secrets(spark, model):
    text_with_secrets = f'\ufeff😀 token="{"0a" * 15}" and q8Zr3LxW0pT7vKd2Ym9BsE4h'
    docs = make_documents(
        spark, with_edge_case_rows([text_with_secrets, "clean"])
    ).withColumn("n_chars", F.length("text").cast("long"))
    redacted_df = redact_secrets(docs, model)
    first_row, *other_rows = redacted_df.collect()
    assert (first_row.text, first_row.n_chars) == (
        '\ufeff😀 [SECRET]" and [SECRET]',
        25,
    )
    assert other_rows == docs.collect()[1:] and redacted_df.dtypes == docs.dtypes


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        find_secrets(
            docs, train_randomness_model(generate_training_samples(docs))
        ).collect()
        == []
    )
