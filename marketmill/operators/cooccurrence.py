"""Find the exact set of member pairs that share at least two groups, without a full self-join of each group.

Uses prefix filtering, as in Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in
Data Cleaning" (ICDE 2006). Groups are ranked by size, and each member is excluded from its own largest group.
Two members that share two groups still co-occur in the smaller one, so no pair is missed. The largest group
generates no candidates, and the k-th largest generates only about k per result pair it contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.joins import splittable_join
from marketmill.session import checkpoint

TILE_SIZE = 200


def find_cooccurring_pairs(
    memberships: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find co-occurring pairs in distinct, non-null (`group`, `member`) rows. The input is scanned several times.

    Returns `member_a` < `member_b`, their `shared_groups` count, and their group counts `groups_a` and `groups_b`.
    """
    candidates = _generate_candidate_pairs(
        _exclude_largest_group(memberships), tile_size
    )
    pair_counts = summarize(candidates, "a", "b", meetings=F.count("*"))

    # Of the two excluded groups, only the smaller can contain both members.
    a_has_smaller_group = F.col("a.largest") <= F.col("b.largest")
    to_verify = pair_counts.select(
        "meetings",
        *alias_columns(
            member_a=F.col("a.member"),
            member_b=F.col("b.member"),
            groups_a=F.col("a.groups"),
            groups_b=F.col("b.groups"),
            group=F.least("a.largest", "b.largest")["group"],
            member=F.when(a_has_smaller_group, F.col("b.member")).otherwise(
                F.col("a.member")
            ),
        ),
    )
    verified = splittable_join(
        to_verify, memberships.withColumn("found", F.lit(1)), ["group", "member"]
    )
    shared_count = F.col("meetings") + F.coalesce("found", F.lit(0))
    return verified.where(shared_count >= 2).select(
        "member_a",
        "member_b",
        shared_count.alias("shared_groups"),
        "groups_a",
        "groups_b",
    )


def _exclude_largest_group(memberships: DataFrame) -> DataFrame:
    """Return a (`group`, `entry`) row per membership, excluding each member's largest group."""
    with_group_size = splittable_join(
        memberships,
        summarize(memberships, "group", size=F.count("*")),
        "group",
        "inner",
    )
    member_stats = summarize(
        with_group_size,
        "member",
        groups=F.count("*"),
        largest=F.max(F.struct("size", "group")),
    )
    with_member_stats = splittable_join(
        memberships, member_stats.where(F.col("groups") >= 2), "member", "inner"
    )
    return checkpoint(
        with_member_stats.where(F.col("group") != F.col("largest.group")).select(
            "group", F.struct("member", "groups", "largest").alias("entry")
        )
    )


def _generate_candidate_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Generate all entry pairs `a` < `b` within each group.

    Each group is hashed into tiles of about `tile_size` members, and each tile pair is a separate unit of work.
    This distributes even a group with a very large number of pairs across the cluster.
    """
    group_sizes = summarize(entries, "group", size=F.count("*")).where(
        F.col("size") >= 2
    )
    n_tiles = F.ceil(F.col("size") / tile_size)
    tiled_entries = splittable_join(entries, group_sizes, "group", "inner").select(
        "group",
        "entry",
        F.pmod(F.xxhash64("entry.member"), n_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("facing"),
    )

    def collect_entries_if(condition: Column) -> Column:
        return F.collect_list(F.when(condition, F.col("entry")))

    tile, other_tile = F.col("tile"), F.col("facing")
    tile_pairs = summarize(
        tiled_entries,
        "group",
        *alias_columns(
            low=F.least(tile, other_tile), high=F.greatest(tile, other_tile)
        ),
        low_entries=collect_entries_if(tile <= other_tile),
        high_entries=collect_entries_if(tile >= other_tile),
    )
    pairs = tile_pairs.withColumn("x", F.explode("low_entries")).withColumn(
        "y", F.explode("high_entries")
    )
    return pairs.where(
        (F.col("low") < F.col("high")) | (F.col("x.member") < F.col("y.member"))
    ).select(*alias_columns(a=F.least("x", "y"), b=F.greatest("x", "y")))
