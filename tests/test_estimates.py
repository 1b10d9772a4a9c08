"""Test estimates on tables that are large enough for sampling and sketching to matter."""

import pytest
from pyspark.sql import functions as F

import unwide
from tests.brute_force import row_multiset
from unwide import FD


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where ``hot`` is null in a third of the rows and other values occur twice."""
    return spark.range(300_000).selectExpr(
        "id",
        "if(id < 100000, NULL, id div 2) AS hot",
        "pmod(xxhash64(id), 5) AS noise",
        "pmod(xxhash64(id, 1), 40) AS medium",
        "id % 2 = 0 OR id < 100000 AS flag",
    )


def test_fd_error_estimates_are_within_tolerance_and_zero_for_exact_fds(skewed):
    fds = [FD(a, b) for a in skewed.columns for b in skewed.columns if a != b]
    exact_counts = {
        row[:2]: row.rows_to_remove
        for row in unwide.validate_fds(skewed, fds).collect()
    }
    for row in unwide.estimate_fd_errors(skewed).collect():
        error_rate = exact_counts[row[:2]] / row.n_rows
        assert row.approx_error == pytest.approx(
            error_rate, abs=0.02 if error_rate else 0
        )


def test_key_screening_keeps_true_keys_and_estimates_within_five_percent(skewed):
    column_sets = ["id", "hot", ("hot", "flag"), ("noise", "medium")]
    exact_rows = unwide.check_superkeys(skewed, column_sets).collect()
    for estimate, exact in zip(
        unwide.screen_keys(skewed, column_sets).collect(), exact_rows
    ):
        assert estimate.approx_distinct == pytest.approx(exact.n_groups, rel=0.05)
        assert estimate.maybe_key == exact.is_superkey


def test_finds_heavy_hitters_in_high_cardinality_columns(skewed):
    df = skewed.withColumn("rare", F.expr("if(id % 100 = 0, -1, id)"))
    expected = [("hot", None, 100_000), ("rare", "-1", 3000)]
    assert row_multiset(unwide.heavy_values(df, ["id", "hot", "rare"])) == row_multiset(
        expected
    )


def test_monthly_sketches_merge_across_incremental_loads(spark):
    def build_sketches(first_id, month_expr):
        df = spark.range(first_id, first_id + 60_000)
        dated_df = df.withColumn("at", F.expr(f"make_date(2024, {month_expr}, 15)"))
        return unwide.monthly_sketches(dated_df, ["id"], "at")

    growth = unwide.entity_growth(
        build_sketches(0, "1 + id % 2").union(build_sketches(30_000, "2 + id % 2"))
    )
    monthly_rows = growth.orderBy("month_start").collect()
    assert [row.n_rows for row in monthly_rows] == [30_000, 60_000, 30_000]
    assert [row.approx_so_far for row in monthly_rows] == pytest.approx(
        [30e3, 75e3, 90e3], rel=0.05
    )


def test_group_sampling_is_independent_of_other_rows(spark):
    df = spark.range(2000)
    full_sample = unwide.sample_whole_groups(df, "id", 0.1)
    subset_sample = unwide.sample_whole_groups(
        df.filter("id < 1000").repartition(3), "id", 0.1
    )
    assert row_multiset(subset_sample) == row_multiset(full_sample.filter("id < 1000"))
    assert unwide.sample_whole_groups(df, "id", 1).count() == 2000
    assert unwide.sample_whole_groups(df, "id", 0).isEmpty()
