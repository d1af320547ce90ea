"""Test distributed operators against brute-force results, with coalescing disabled to exercise partition boundaries."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from marketmill.operators.components import connected_components
from marketmill.operators.cooccurrence import find_cooccurring_pairs
from marketmill.operators.grouping import expand_grouping_sets, first_per_key
from marketmill.operators.intervals import daily_changes, validity_periods
from marketmill.operators.sequences import BlockedSequence
from tests.comparison import assert_same_rows


@pytest.fixture(autouse=True)
def separate_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def test_first_per_key_keeps_one_whole_row(spark):
    df = spark.createDataFrame(
        [(3, "a", 1), (2, "a", None), (9, None, 5), (7, None, 6)],
        "line int, k string, v int",
    )
    assert_same_rows(
        first_per_key(df, ["k"], "line").collect(), [("a", None, 2), (None, 6, 2)]
    )


def test_grouping_sets_distinguish_rollup_nulls_from_data_nulls(spark):
    df = spark.createDataFrame([("x",), (None,)], "k string")
    counts_df = (
        expand_grouping_sets(df, {"all": [], "each": ["k"]})
        .groupBy("grain", "k")
        .count()
    )
    assert_same_rows(
        counts_df.collect(), [("all", None, 2), ("each", "x", 1), ("each", None, 1)]
    )


def test_running_aggregates_carry_across_blocks(spark, chance):
    values = [chance.randint(-50, 50) for _ in range(200)]
    sequence = BlockedSequence.of(
        spark.createDataFrame(enumerate(values), "i int, v int"), F.col("i")
    )
    assert sequence.rows.select("block").distinct().count() > 4
    actual_df = (
        sequence.with_running_totals(total=F.col("v"))
        .with_running_maxima(most=F.col("v"))
        .rows
    )
    expected = zip(range(200), accumulate(values), accumulate(values, max))
    assert_same_rows(actual_df.select("i", "total", "most").collect(), expected)


def test_lag_and_lead_skip_empty_blocks(spark):
    ids = [0, 1, 70, 199]
    sequence = BlockedSequence.of(spark.range(200).repartition(3), F.col("id")).where(
        F.col("id").isin(ids)
    )
    actual_df = (
        sequence.with_previous("before", "id")
        .with_next("after", "id")
        .rows.select("before.id", "id", "after.id")
    )
    assert_same_rows(actual_df.collect(), zip([None, *ids], ids, [*ids[1:], None]))


def test_validity_periods_with_skewed_key_spanning_multiple_blocks(spark, chance):
    events = sorted(
        (chance.choice("aaaaaabcdefgh"), time, chance.choice(["x", "x", "y", None]))
        for time in range(300)
    )
    expected = []
    for key, key_events in groupby(events, lambda event: event[0]):
        starts = [next(run) for _, run in groupby(key_events, lambda event: event[2])]
        ends = [*(time for _, time, _ in starts[1:]), None]
        expected += [
            (key, time, end, value) for (_, time, value), end in zip(starts, ends)
        ]
    periods_df = validity_periods(
        spark.createDataFrame(events, "k string, t int, v string"), "k", "t", "v"
    )
    assert_same_rows(periods_df.collect(), expected)


def test_overlapping_intervals_count_each_key_once(spark, chance):
    days = [date(2018, 1, 1) + timedelta(offset) for offset in range(30)]
    intervals = [
        ("s", chance.randrange(12), chance.choice(days), chance.choice(days))
        for _ in range(80)
    ]
    intervals_df = spark.createDataFrame(
        intervals, "series string, k int, start date, stop date"
    )
    changes = {
        row.day: row.change
        for row in daily_changes(intervals_df, "series", "k").collect()
    }
    expected = [
        len({key for _, key, start, stop in intervals if start <= day < stop})
        for day in days
    ]
    assert list(accumulate(changes.get(day, 0) for day in days)) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    chain = chance.sample(range(1000, 1150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((2050, leaf) for leaf in range(2000, 2100)),
        *((chance.randrange(200), chance.randrange(200)) for _ in range(130)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        spark.createDataFrame([*edges, (5, None), (None, None)], "a int, b int"),
        "a",
        "b",
    )
    assert_same_rows(
        actual_df.collect(),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


@pytest.mark.parametrize("tile_members", [3, 500])
def test_cooccurring_pairs_match_full_self_join(spark, chance, tile_members):
    sizes = [60, 60, 45, *(chance.randint(1, 6) for _ in range(80))]
    groups = [sorted(chance.sample(range(90), size)) for size in sizes]
    member_counts = Counter(member for members in groups for member in members)
    pair_counts = Counter(
        pair for members in groups for pair in combinations(members, 2)
    )
    memberships = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    pairs_df = find_cooccurring_pairs(
        spark.createDataFrame(memberships, "group int, member int"), tile_members
    )
    assert_same_rows(
        pairs_df.collect(),
        [
            (a, b, n, member_counts[a], member_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= 2
        ],
    )


def test_group_containing_all_members_does_not_cause_pair_explosion(spark):
    members_df = spark.range(100_000).withColumnRenamed("id", "member")
    small_groups_df = members_df.withColumn("group", F.floor(F.col("member") / 2))
    pairs_df = find_cooccurring_pairs(
        small_groups_df.unionByName(members_df.withColumn("group", F.lit(-1)))
    )
    assert pairs_df.groupBy("shared_groups").count().collect() == [(2, 50_000)]
