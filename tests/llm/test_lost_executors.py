"""Test that operators that shuffle return correct results when shuffle output is repeatedly lost."""

import pytest

from marketmill.llm.near_dedup import find_near_duplicate_groups
from tests.llm.corpora import make_documents, replace_random_words, prose
from tests.llm.test_near_dedup import brute_force_groups
from tests.llm.test_suffix_dedup import assert_matches_brute_force

pytestmark = pytest.mark.usefixtures("failing_executor")

ROWS = [(i, replace_random_words(prose(300, i % 7), i % 9, i)) for i in range(60)]


def test_suffix_dedup_tolerates_executor_loss(spark):
    assert_matches_brute_force(spark, ROWS, 400)


def test_near_dedup_tolerates_executor_loss(spark):
    groups = find_near_duplicate_groups(make_documents(spark, ROWS)).select(
        "doc_id", "group_id"
    )
    assert dict(groups.collect()) == brute_force_groups(ROWS)
