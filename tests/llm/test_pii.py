"""All personal data in these tests is synthetic."""

import random
import re

import numpy as np
import pytest

from marketmill.llm.pii import (
    estimate_reliabilities,
    find_pii,
    redact_pii,
    train_span_classifier,
)
from tests.llm.corpora import (
    make_documents,
    get_executed_plan,
    prose,
    with_edge_case_rows,
)

FRAGMENTS = [
    "4111",
    "1111 ",
    "0",
    "255.",
    "256.",
    "001.",
    "7",
    "+",
    "-",
    " ",
    "(",
    ")",
    "@",
    "a.b",
    "_",
    "é😀",
]

PII_EXAMPLES = {
    "Please call {} after six.": ("(415) 555-0134", "telephone"),
    "My mobile is {}.": ("0171 5550123", "telephone"),
    "It was signed by {} on Monday.": ("Maria Gonzalez", "name"),
    "Ask Dr. {} about it.": ("Quorra Vantesh", "name"),
    "Her SSN is {}.": ("219-09-9999", "ssn"),
    "Pay into {} today.": ("DE89 3704 0044 0532 0130 00", "iban"),
    "He was born on {} in town.": ("1984-03-12", "birthdate"),
    "She lives at {} now.": ("42 Quarry Hill Road", "address"),
    "Write to {} soon.": ("jane [at] example [dot] org", "mailbox"),
}
NON_PII_EXAMPLES = [
    "It is under the General Public License.",
    "Your order number 5551234567 has left.",
    "The file has 123456789 bytes.",
    "It was built on 2019-03-12 and ran 1990-1995.",
    "The code DE00 3704 0044 0532 0130 00 is wrong.",
    "Wild Blue Yonder is a song.",
    "Buy Buy Buy",
]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def by_the_rules(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    sentences = [
        *[template.format(value) for template, (value, _) in PII_EXAMPLES.items()][::2],
        *NON_PII_EXAMPLES[::2],
        "a@b.example",
    ]
    texts = [
        f"{prose(20, i)}. {sentences[i % len(sentences)]} {prose(20, -i)}"
        for i in range(200)
    ]
    return train_span_classifier(make_documents(spark, with_edge_case_rows(texts)))


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 4)) < true_reliabilities, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.02)


def test_rules_match_reference_regexes(spark, classifier):
    rng = random.Random(7)
    rows = with_edge_case_rows(
        [
            "".join(rng.choices(FRAGMENTS, [4, 4, 1, 3, 1, 3] + [1] * 10, k=80))
            for _ in range(500)
        ]
    )
    findings_df = find_pii(make_documents(spark, rows), classifier)
    expected = [by_the_rules(t or "") for _, t in rows]
    assert {kind for spans in expected for *_, kind in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert [(row.doc_id, row.by_rule) for row in findings_df.collect()] == [
        (i, e) for (i, _), e in zip(rows, expected)
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(findings_df))


def test_handles_long_inputs_and_many_matches(spark, classifier):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "x@" + "a." * 200_000,
        "+1" + "7" * 400_000,
        "é a@b.cd " * 20_000,
    ]
    findings = find_pii(make_documents(spark, enumerate(texts)), classifier).collect()
    assert [len(row.by_rule) for row in findings] == [0, 0, 1, 0, 20_000]


def test_classifier_detects_additional_pii_without_false_positives(spark, classifier):
    texts = [
        *[template.format(value) for template, (value, _) in PII_EXAMPLES.items()],
        *NON_PII_EXAMPLES,
        "Call +1 (415) 555-0134.",
    ]
    findings = find_pii(make_documents(spark, enumerate(texts)), classifier).collect()
    detected = [
        (text[span.start : span.end], span.kind)
        for text, row in zip(texts, findings)
        for span in row.by_model
    ]
    assert detected == list(PII_EXAMPLES.values())


def test_redacts_pii(spark, classifier):
    docs = make_documents(
        spark,
        [(1, "Mail Peter Schmidt: p@x.example, 10.0.0.1"), (2, None), (3, "clean")],
    )
    redacted_df = redact_pii(docs, classifier)
    assert [row.text for row in redacted_df.collect()] == [
        "Mail [NAME]: [EMAIL], [IP]",
        None,
        "clean",
    ]
    assert redacted_df.dtypes == docs.dtypes


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert find_pii(docs, train_span_classifier(docs)).collect() == []
