"""Spark runtime utilities: shared scratch space, size estimates and concurrent jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# Below MIN_REPARTITION_BYTES a shuffle costs more than it saves. SPLIT_BYTES is a typical input split.
MIN_REPARTITION_BYTES = 16 * 1024
SPLIT_BYTES = 128 * 1024 * 1024

# In a shuffle buffer, a few copies of a row take roughly 20 times the row's size in Parquet.
SHORT_SPLIT_BYTES = 16 * 1024 * 1024

Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_lock = threading.Lock()
_scratch_spaces: list[str] = []

_settings_lock = threading.Lock()
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="unwide-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    parent = _scratch_spaces[-1] if _scratch_spaces else shared_folder(spark)
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Nest all ``new_folder`` paths in this process under a directory that is deleted on exit.

    Results are lazy and may read staged tables, so write them elsewhere before the context exits.
    """
    _scratch_spaces.append(new_folder(spark, "scratch"))
    try:
        yield
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(_scratch_spaces.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def session_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings.

    Contexts may overlap across threads. The most recently entered context that is still active
    takes precedence, and the original value is restored when the last one exits.
    """
    block = object()
    try:
        with _settings_lock:
            for name, value in changes.items():
                values = _overrides.setdefault(
                    (spark, name), {None: spark.conf.get(name, None)}
                )
                values[block] = value
                spark.conf.set(name, value)
        yield
    finally:
        with _settings_lock:
            for name in changes:
                if block in _overrides.get((spark, name), ()):
                    _remove_override(spark, name, block)


def _remove_override(spark: SparkSession, name: str, block: object) -> None:
    del _overrides[spark, name][block]
    *earlier_values, value = _overrides[spark, name].values()
    if not earlier_values:
        del _overrides[spark, name]
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` to a reliable checkpoint that survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_to_disk(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Unlike a checkpoint, the result has accurate size statistics, so downstream joins can decide
    whether to broadcast it, and downstream scans benefit from column pruning.
    """
    staging_path = new_folder(df.sparkSession, "stage")
    df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


def collect_and_free_shuffles(df: DataFrame) -> list[Row]:
    """Collect a small summary DataFrame and clean up its shuffle files.

    Spark otherwise keeps the files until the plan is garbage collected, so they accumulate over a
    long series of passes.
    """
    rows = df.collect()
    _free_shuffles(df)
    return rows


def stage_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Stage ``df`` with ``stage_to_disk`` and clean up its shuffle files."""
    # A write replans the query, whereas a checkpoint runs the plan whose shuffles we can clean up.
    checkpointed_df = checkpoint_eagerly(df)
    _free_shuffles(df)
    return stage_to_disk(checkpointed_df)


def _free_shuffles(df: DataFrame) -> None:
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` for reuse across multiple writes, and unpersist it on exit."""
    df.persist()
    try:
        df.count()
        # A fresh plan uses the actual cached size instead of the original plan's estimate.
        yield df.select("*")
    finally:
        df.unpersist()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


@contextmanager
def short_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file input partitions at ``SHORT_SPLIT_BYTES``.

    A map task that writes to many shuffle partitions buffers all its output in memory or spills it.
    Jobs that shuffle several copies of each row therefore need smaller input partitions.
    """
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    max_bytes = min(configured_bytes, SHORT_SPLIT_BYTES)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": str(max_bytes)}):
        yield


def compute_summary(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Return the small ``summary_df``, computed eagerly under ``short_splits`` if ``df`` is large."""
    if df.isStreaming or fits_broadcast(df):
        return summary_df
    with short_splits(df.sparkSession):
        return report_frame(
            df.sparkSession, summary_df.collect(), summary_df.schema.toDDL()
        )


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per task slot."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), task_slots(spark))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table with few input files across all cores before a row-expanding operation.

    The table is returned unchanged if it is tiny or has enough files or bytes to use all cores.
    """
    n_slots = task_slots(df.sparkSession)
    if not MIN_REPARTITION_BYTES < estimated_bytes(df) < n_slots * SPLIT_BYTES:
        return df
    return df if len(df._jdf.inputFiles()) >= n_slots else df.repartition(n_slots)


def repartition_and_stage(df: DataFrame) -> DataFrame:
    """Apply ``ensure_parallelism`` and stage any repartitioned result, so it is shuffled only once."""
    repartitioned_df = ensure_parallelism(df)
    return df if repartitioned_df is df else stage_to_disk(repartitioned_df)


def parallel_map(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool so that its Spark jobs run concurrently."""
    items = list(items)
    if len(items) < 2:
        return [work(item) for item in items]
    with ThreadPoolExecutor(min(len(items), MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)


def report_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows that describe columns, dependencies or tables."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    # Arrow transfers the rows directly to the JVM, which avoids starting a Python worker.
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type)
