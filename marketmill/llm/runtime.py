"""Utilities for running NumPy code in Spark tasks, materializing results, and sampling training data."""

import ctypes
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmill.session import create_work_dir
from marketmill.sources import files

Batches = Iterable[pa.RecordBatch]

# One array or list per column, in schema order.
Columns = Sequence[Sequence]

# Broadcasting this many ids is far cheaper than shuffling the text side of the join.
MAX_BROADCAST_KEYS = 4_000_000

_LIBRARY_DIR = Path(__file__).parents[1]
_SHIP_LIBRARY_LOCK = Lock()
_contexts_with_library = WeakSet()


def whole_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields columns as arrays or lists."""
    to_table = _make_arrow_table_factory(rows.sparkSession, schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        release_memory()
        for columns in func(batches):
            yield from to_table(columns).to_batches()
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `applyInArrow` with a function that returns columns as arrays or lists. Callers must bound group sizes."""
    to_table = _make_arrow_table_factory(rows.sparkSession, schema)
    return rows.groupBy(*keys).applyInArrow(lambda group: to_table(func(group)), schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], np.ndarray],
    return_type: str,
    max_bytes: int,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `func` on batches of about `max_bytes` of text."""
    _ship_library(spark)

    def process_texts(texts: pa.Array) -> pa.Array:
        release_memory()
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts})], "text", max_bytes
        )
        return pa.array(np.concatenate([func(batch["text"]) for batch in batches]))

    return F.arrow_udf(process_texts, return_type)


def rebatch_by_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about `max_bytes` in `column`. An oversized row gets its own batch."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        start = 0
        while start < len(ends):
            stop = max(
                start + 1,
                np.searchsorted(
                    ends, max_bytes + (ends[start - 1] if start else 0), "right"
                ),
            )
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()
            start = stop


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused and would otherwise stay at their peak size."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available, and only needed, with glibc.
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def release_session_memory(spark: SparkSession) -> bool:
    """Release freed driver memory in Python and the JVM, and return whether the JVM supports native heap trimming.

    The JVM retains the off-heap memory used to compile earlier plans, which accumulates over a long job.
    """
    release_memory()
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    # Py4J can't access the MBean server's implementation class, so invoke it through its public interface.
    class_names = (
        "javax.management.ObjectName",
        "java.lang.String",
        "[Ljava.lang.Object;",
        "[Ljava.lang.String;",
    )
    param_types = new_array(jvm.java.lang.Class, 4)
    arguments = new_array(jvm.java.lang.Object, 4)
    param_types[:] = [jvm.java.lang.Class.forName(name) for name in class_names]
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    invoke_method = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getMethod("invoke", param_types)
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
        return True
    return False


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to shared storage and read them back, so they survive executor loss and have size statistics."""
    path = f"{create_work_dir(rows.sparkSession, purpose)}/rows"
    release_session_memory(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if `keys` has at most `MAX_BROADCAST_KEYS` rows; otherwise joins shuffle.

    Expects a materialized DataFrame with only a few numeric columns.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_hash_sample_filter(
    rows: DataFrame, key: str, max_keys: int
) -> tuple[Column, int]:
    """Return a filter that samples at most `max_keys` distinct values of `key`, and the number sampled.

    The values with the lowest hashes are selected, so the sample doesn't depend on the partitioning. Only the key
    column is read, and only about `2 * max_keys` hashes are shuffled.
    """
    release_session_memory(rows.sparkSession)
    rank = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(2**62))
    ranks = rows.where(F.col(key).isNotNull()).select(rank.alias("rank"))
    num_keys = ranks.agg(F.approx_count_distinct("rank")).first()[0]
    candidates = ranks.where(
        F.col("rank") <= int(2**62 * min(1, 2 * max_keys / max(num_keys, 1)))
    ).distinct()
    max_rank, sample_size = (
        candidates.orderBy("rank")
        .limit(max_keys)
        .agg(F.max("rank"), F.count("*"))
        .first()
    )
    return (
        F.col(key).isNotNull() & (rank <= (max_rank if sample_size else -1)),
        sample_size,
    )


def _make_arrow_table_factory(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.Table]:
    _ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(
        list(columns) or [[]] * len(arrow_schema), schema=arrow_schema
    )


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library so that Python workers can import it without installing it."""
    with _SHIP_LIBRARY_LOCK:
        if spark.sparkContext not in _contexts_with_library and _LIBRARY_DIR.is_dir():
            zip_path = files.absolute(
                spark, f"{create_work_dir(spark, 'code')}/{_LIBRARY_DIR.name}.zip"
            )
            files.write_bytes(spark, zip_path, _zip_library())
            spark.sparkContext.addPyFile(zip_path)
            _contexts_with_library.add(spark.sparkContext)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _LIBRARY_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_LIBRARY_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
