"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tu va wen xi yo zü".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score kept root node id text_hash found sections start length ids host template bucket row rows".split()


def words(count: int, seed: object) -> list[str]:
    """Generate random words of one to four syllables, so that a few are frequent and most are rare."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(tokens)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    partitions: int = 2,
    **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column types, plus extra columns to expose name collisions."""
    columns = list(zip(*rows)) or [[]] * len(types)
    df = spark.createDataFrame(pa.table(columns, schema=pa.schema(types))).coalesce(
        partitions
    )
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in types}
    )


def make_documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 2,
) -> DataFrame:
    return table(spark, rows, partitions, doc_id=pa.int64(), text=pa.string())


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Number the texts from 0, then append null, empty and blank texts, a duplicated row and a row with a null ID."""
    duplicate = (9003, prose(90, "twice"))
    return [
        *enumerate(texts),
        (9000, None),
        (9001, ""),
        (9002, " \n\t"),
        duplicate,
        duplicate,
        (None, prose(70, "no id")),
    ]


def brute_force_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by brute force, mapping each node to the smallest ID in its component."""
    components = {node: node for node in node_ids}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if root == high else root for node, root in components.items()
            }
    return components


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison that counts duplicates."""
    return Counter(map(tuple, rows))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
