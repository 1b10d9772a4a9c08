"""Results must not change when Spark recomputes part of a shuffle, e.g. after executor loss."""

from pyspark.sql import functions as F

import unwide
from tests.brute_force import row_multiset, random_rows
from tests.samples import ABC
from unwide.operators.skew import lookup_join, many_to_many_join


def simulate_shuffle_output_loss(spark):
    """Unregister every second map output of each shuffle and return the number removed."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffles = tracker.shuffleStatuses().toList().iterator()
    n_removed = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        map_statuses = shuffle._2().mapStatuses()
        for index in range(0, len(map_statuses), 2):
            if map_statuses[index] is not None:
                shuffle._2().removeMapOutput(index, map_statuses[index].location())
                n_removed += 1
    return n_removed


def is_deterministic_on_retry(spark, df):
    """Return whether each partition recomputes to the same rows, as partial retries require."""
    with_partition_id_df = df.withColumn("task", F.spark_partition_id())
    before = row_multiset(with_partition_id_df)
    return simulate_shuffle_output_loss(spark) > 0 and row_multiset(
        with_partition_id_df
    ) == before != row_multiset([])


def test_salted_join_partitioning_is_deterministic_on_retry(spark, table, as_if_large):
    df = table(ABC, random_rows(0, 300, [3, 20, 20])).repartition(5, "b")
    assert is_deterministic_on_retry(
        spark, lookup_join(df, df.groupBy("a").count(), "a")
    )
    assert is_deterministic_on_retry(
        spark, many_to_many_join(df.drop("c").distinct(), df.drop("b").distinct(), "a")
    )


def test_range_bounds_and_surrogate_keys_are_deterministic_on_retry(
    spark, table, as_if_large
):
    df = table(ABC, random_rows(1, 600, [3, 3, 400])).repartition(5, "c")
    assert is_deterministic_on_retry(spark, unwide.value_history(df, "a", "b", "c"))
    assert is_deterministic_on_retry(spark, unwide.add_surrogate_key(df, "c", "id"))
