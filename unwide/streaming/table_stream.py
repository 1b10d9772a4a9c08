"""Write one stream to multiple tables with exactly-once semantics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from unwide.runtime import (
    cached,
    estimated_bytes,
    shuffle_partition_count,
    run_concurrently,
)
from unwide.sources.batch_table import BatchTable, UpsertSpec, Transform

# Spark doesn't coalesce small partitions in a stateful stream, so each would become its own file.
_BYTES_PER_FILE = 4 * 1024 * 1024


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, oldest first.

    Each batch includes all available files, or as many as fit in ``max_bytes`` (at least one).
    """
    # By default Spark silently skips a file that is a week older than the newest it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # Spark can only stream from a single file if its path is a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


class TableStream:
    """Writes each micro-batch to ``BatchTable`` sinks stored under ``path`` with the checkpoint.

    After a restart, Spark replays the incomplete batch with the same batch ID, and tables that have
    already committed it skip it.
    """

    def __init__(self, stream: DataFrame, path: str):
        self.stream = stream
        self.path = path
        self.tables: dict[str, BatchTable] = {}
        self._steps: list[Transform] = []
        self._feeds: dict[str, Transform] = {}
        # An empty batch, passed through the transforms to infer the table schemas.
        self._specimen = stream.sparkSession.read.schema(stream.schema).parquet()

    def then(self, transform: Transform) -> TableStream:
        """Apply ``transform`` to each micro-batch. Call this before any ``feed``."""
        self._steps.append(transform)
        self._specimen = transform(self._specimen)
        return self

    def feed(
        self,
        name: str,
        transform: Transform,
        upsert_spec: UpsertSpec | None = None,
        view: Transform | None = None,
        table_cls: type[BatchTable] = BatchTable,
    ) -> TableStream:
        """Register table ``name`` as a sink for the output of ``transform`` on each micro-batch."""
        spark = self.stream.sparkSession
        schema = transform(self._specimen).schema
        self.tables[name] = table_cls(
            spark, f"{self.path}/{name}", schema, upsert_spec, view
        )
        self._feeds[name] = transform
        return self

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        for step in self._steps:
            batch = step(batch)
        # Caching updates Spark's state even if every table skips the batch.
        with cached(batch) as batch:
            n_files = _output_file_count(batch)
            appends = [
                partial(
                    table.append,
                    transform(batch.coalesce(n_files)).coalesce(n_files),
                    batch_id,
                )
                for table, transform in zip(self.tables.values(), self._feeds.values())
            ]
            run_concurrently(batch.sparkSession, *appends)

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background, passing keyword arguments to Spark's ``trigger``."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._apply)
        writer = writer.option("checkpointLocation", f"{self.path}/_checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self) -> TableStream:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def read(self, name: str) -> DataFrame:
        """Read the current contents of table ``name``."""
        return self.tables[name].read()


def _output_file_count(batch: DataFrame) -> int:
    return min(
        1 + estimated_bytes(batch) // _BYTES_PER_FILE,
        shuffle_partition_count(batch.sparkSession),
    )
