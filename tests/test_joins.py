"""Test natural joins and join sizes against brute force, and skew handling for hot keys."""

import pytest
from pyspark.sql import functions as F

import unwide
from tests.brute_force import Table, row_multiset, int_schema, join_all, random_rows
from tests.samples import ABC, TRIANGLE_JD, TRIANGLE_ROWS
from unwide.operators.skew import lookup_join, many_to_many_join, null_safe_join

JOIN_TOPOLOGIES = {
    "chain": ["ab", "cd", "bc"],
    "star": ["ab", "ac", "ade"],
    "nested": ["abc", "ab", "b"],
    "triangle": ["ab", "bc", "ac"],
    "triangle with tails": ["abd", "bc", "ac", "ce"],
    "square": ["ab", "bc", "cd", "ad"],
    "tetrahedron": ["abc", "abd", "acd", "bcd"],
}


def random_join_tables(table, topology):
    relations = [
        Table(cols, set(random_rows(i, 5 * len(cols), [3] * len(cols))))
        for i, cols in enumerate(topology)
    ]
    return [table(int_schema(rel.columns), rel.rows) for rel in relations], join_all(
        relations
    )


@pytest.mark.parametrize("shape", JOIN_TOPOLOGIES)
def test_join_rows_and_size_match_brute_force(table, shape):
    dfs, expected = random_join_tables(table, JOIN_TOPOLOGIES[shape])
    assert row_multiset(unwide.natural_join(dfs)) == row_multiset(expected.rows)
    assert unwide.join_size(dfs).first().joined_rows == len(expected.rows) > 0


@pytest.mark.parametrize("shape", ["chain", "triangle with tails"])
def test_salted_join_rows_and_size_match_brute_force(table, as_if_large, shape):
    dfs, expected = random_join_tables(table, JOIN_TOPOLOGIES[shape])
    assert row_multiset(unwide.natural_join(dfs)) == row_multiset(expected.rows)
    assert unwide.join_size(dfs).first().joined_rows == len(expected.rows)


def test_disconnected_tables_are_counted_but_not_cross_joined(table):
    dfs, expected = random_join_tables(table, ["ab", "cd", "b"])
    assert unwide.join_size(dfs).first().joined_rows == len(expected.rows)
    with pytest.raises(ValueError, match="no column connects"):
        unwide.natural_join(dfs)


def test_join_size_is_exact_beyond_bigint_range(spark):
    dfs = [spark.range(100_000).selectExpr("1 AS k", f"id AS v{i}") for i in range(4)]
    assert unwide.join_size(dfs).first().joined_rows == 10**20


def test_cyclic_join_stays_linear_when_pairwise_joins_are_quadratic(spark):
    n = 100_000
    edges_df = (
        spark.range(n)
        .selectExpr("0L", "id")
        .union(spark.range(1, n).selectExpr("id", "0L"))
    )
    dfs = [edges_df.toDF(*pair) for pair in TRIANGLE_JD.components]
    assert unwide.natural_join(dfs).count() == 3 * n - 2


def test_check_lossless_counts_missing_and_spurious_rows_for_external_table(table):
    df = table(ABC, [(1, 1, 1), (2, 2, 2), (None, 3, 3), (None, 3, 3)])
    external_df = table("a int, b int", [(1, 1), (1, 1), (1, 9), (None, 3)])
    assert tuple(unwide.check_lossless(df, [external_df, ("a", "c")]).first()) == (
        3,
        3,
        1,
        1,
        False,
    )
    with pytest.raises(ValueError, match="leave out"):
        unwide.check_lossless(df, ["a", "b"])


def test_detects_spurious_rows_in_triangle_join(table):
    spurious_df = unwide.spurious_rows(
        table(ABC, TRIANGLE_ROWS[:3]), TRIANGLE_JD.components
    )
    assert row_multiset(spurious_df) == row_multiset([(1, 1, 1)])


def test_compare_relations_ignores_order_and_duplicates(table):
    left = table("x int, y string", [(1, None), (1, None), (2, "b")])
    right = table("y string, x int", [("B", 2), (None, 1)])
    assert row_multiset(unwide.compare_relations(left, right)) == row_multiset(
        [("left", 2, "b"), ("right", 2, "B")]
    )
    assert unwide.compare_relations(left, left.select("y", "x").distinct()).isEmpty()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_with_mixed_integer_key_types(
    table, as_if_large, how
):
    df = table("k int, v int", random_rows(0, 60, [4, 5]))
    lookup_df = table(
        "k bigint, name string", [(None, "none"), (1, "one"), (9, "unused")]
    )
    assert row_multiset(lookup_join(df, lookup_df, "k", how)) == row_multiset(
        null_safe_join(df, lookup_df, "k", how)
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_large_lookup_table_is_prefiltered_with_semi_join(spark, table, how):
    small_df = table("k bigint", [(7,), (7,), (None,), (-1,)])
    large_df = spark.range(2_000_000).selectExpr("nullif(id, 0) AS k", "id AS v")
    expected = [(7, 7), (7, 7), (None, 0), (-1, None)] if how == "left" else [(-1,)]
    result = lookup_join(small_df, large_df, "k", how)
    assert row_multiset(result) == row_multiset(expected)
    assert (
        "LeftSemi, BuildRight" in result._jdf.queryExecution().executedPlan().toString()
    )


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 6400, 1, 64).selectExpr("id div 10000 AS k")
    assert (
        max_partition_fraction(
            lookup_join(duplicates_df, spark.range(5).toDF("k"), "k", "inner")
        )
        < 0.3
    )


def test_many_to_many_join_spreads_right_side_hot_key_across_partitions(
    spark, as_if_large
):
    left = spark.range(2).selectExpr("id div 10 AS k", "id AS x")
    right = spark.range(3000).selectExpr("id div 10000 AS k", "id AS y")
    assert max_partition_fraction(many_to_many_join(left, right, "k")) < 0.3
