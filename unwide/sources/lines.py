"""Read text files into a DataFrame of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unwide.operators.skew import lookup_join
from unwide.runtime import stage_to_disk


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return each line's ``file_name``, 1-based ``line_no`` and ``line_text`` (no line feed).

    Large files are read in parallel blocks. Lines are numbered within their block and then offset
    by the line count of the file's preceding blocks, so no task has to process a whole file.
    """
    block_key = ["file_name", "block_start"]
    lines = stage_to_disk(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = (
        lines.groupBy(*block_key)
        .agg(F.count("*").alias("n_lines"), F.max("id").alias("last_id"))
        .select(*block_key, (cumulative_lines - F.col("last_id")).alias("shift"))
    )
    line_no = (F.col("id") + F.col("shift")).alias("line_no")
    return lookup_join(lines, stage_to_disk(offsets), block_key, "inner").select(
        "file_name", line_no, "line_text"
    )
