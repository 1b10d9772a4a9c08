"""Test that temporary session config overrides are reverted."""

from unwide.llm.tables import session_settings


def test_overlapping_contexts_restore_original_config(spark):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    original_value = spark.conf.get(conf_key)
    first, second = (session_settings(spark, {conf_key: "77"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "77"
    assert spark.conf.get(conf_key) == original_value
