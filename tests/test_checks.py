"""Test key, dependency and normal form checks."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import unwide
from tests import samples
from tests.brute_force import Table, row_multiset, int_schema, random_rows, subsets
from tests.conftest import settings
from tests.samples import ABC, TRIANGLE_JD
from unwide import FD, MVD


@pytest.mark.parametrize(
    "rows, key, claims, form, culprits",
    [
        ([(1, 1, 5), (1, 2, 5)], "ab", [FD("a", "c")], "1NF", ["a -> c"]),
        ([(1, 1, 5), (2, 1, 5)], "a", [FD("b", "c")], "2NF", ["b -> c"]),
        ([(1, 1, 5), (2, 1, 5)], "ab", [FD("c", "b")], "3NF", ["c -> b"]),
        (
            samples.PRODUCT_ROWS,
            "abc",
            [MVD("a", "b"), TRIANGLE_JD],
            "BCNF",
            ["a ->> b"],
        ),
        (
            samples.TRIANGLE_ROWS,
            "abc",
            [MVD("a", "b"), TRIANGLE_JD],
            "4NF",
            ["a,b;a,c;b,c"],
        ),
        (samples.TRIANGLE_ROWS, "abc", [], "4NF", ["a,b;a,c;b,c"]),
        (
            samples.TRIANGLE_ROWS[:3],
            "ab",
            [FD(["a", "b"], "c"), TRIANGLE_JD],
            "5NF",
            [],
        ),
        ([], "ab", [FD("a", "c"), MVD("a", "b"), TRIANGLE_JD], "5NF", []),
    ],
)
def test_highest_normal_form_is_one_below_first_violation(
    table, rows, key, claims, form, culprits
):
    declarations = unwide.Declarations(tuple(key)).plus(claims)
    result = unwide.highest_normal_form(
        table(ABC, rows * 2), **vars(declarations)
    ).first()
    assert tuple(result) == (len(rows), form, culprits)


def test_table_with_map_column_is_unnormalized(table):
    df = table(
        "k int, m map<string, int>", [(1, {"a": 1, "b": 2}), (1, {"b": 2, "a": 1})]
    )
    assert tuple(unwide.highest_normal_form(df, "k").first()) == (1, "UNF", ["m"])


def test_determinant_with_key_and_non_key_columns_violates_3nf(table):
    df = table(int_schema("abcd"), [(1, 1, 7, 9), (1, 2, 7, 9), (2, 1, 7, 8)])
    fds = [FD(["a", "c"], "d")]
    assert unwide.check_2nf(df, ("a", "b"), fds).isEmpty()
    assert unwide.check_3nf(df, ("a", "b"), fds).first().violates


def test_skips_dependencies_on_missing_columns(table):
    df = table("a int, b int", [(1, 1), (2, 1)])
    assert unwide.check_bcnf(df, [FD("b", "elsewhere")]).isEmpty()
    assert unwide.check_4nf(df, [MVD("b", "elsewhere")]).isEmpty()


def test_checks_5nf_on_all_key_table_without_declared_jds(table):
    assert (
        unwide.check_5nf(table(ABC, samples.TRIANGLE_ROWS), [tuple("abc")])
        .first()
        .violates
    )
    assert not unwide.check_5nf(table("a int", [(1,), (2,)]), ["a"]).first().violates


def test_1nf_flags_mixed_variants_and_only_declared_multivalued_columns(table):
    df = table(
        "v string, tags string, prose string",
        [("1", "a,b", "so, then"), ('"x"', "c", "")],
    )
    report = unwide.check_1nf(df.withColumn("v", F.parse_json("v")), multivalued="tags")
    expected = [
        ("v", 0, True, True),
        ("tags", 1, False, True),
        ("prose", 0, False, False),
    ]
    assert row_multiset(report) == row_multiset(expected)


@pytest.mark.parametrize("seed", range(2))
def test_dependency_violation_counts_match_brute_force(table, seed):
    reference = Table("abcde", random_rows(seed, 50, [3, 3, 2, 4, 2]))
    df = table(int_schema("abcde"), reference.rows).repartition(3)
    column_sets = subsets("abcde", 1, 2)

    fds = [FD(lhs, y) for lhs in column_sets for y in "abcde" if y not in lhs]
    removal_counts = [
        row.rows_to_remove for row in unwide.validate_fds(df, fds).collect()
    ]
    assert removal_counts == [reference.rows_to_remove(fd.lhs, fd.rhs[0]) for fd in fds]

    mvds = [MVD(lhs, rhs) for lhs in column_sets for rhs in column_sets]
    splits = [(m.columns, [n for n in "abcde" if n not in m.dependents]) for m in mvds]
    spurious_counts = [
        row.spurious_rows for row in unwide.validate_mvds(df, mvds).collect()
    ]
    assert spurious_counts == [
        len(reference.rejoined(split).rows) - reference.count("abcde")
        for split in splits
    ]


def test_supports_more_columns_than_grouping_sets_limit(spark):
    dependent_cols = [f"d{i}" for i in range(80)]
    df = spark.range(20).selectExpr(
        "id", "id % 5 AS g", *[f"id % 5 AS {name}" for name in dependent_cols]
    )
    result = unwide.highest_normal_form(df, "id", [FD("g", dependent_cols)]).first()
    assert (result.n_rows, result.highest_form, len(result.blocked_by)) == (
        20,
        "2NF",
        80,
    )


def test_detail_lists_violating_rows_including_duplicates(table, as_if_large):
    df = table(ABC, [(None, 1, 0)] * 7 + [(None, None, 0), (2, 2, 0)])
    expected = [("a -> b", None, 1, 0, 8, 7)] * 7 + [("a -> b", None, None, 0, 8, 1)]
    assert row_multiset(
        unwide.validate_fds(df, [FD("a", "b")], detail=True)
    ) == row_multiset(expected)


def test_reports_list_every_rule_for_empty_table(table):
    empty_df = table(ABC, [])
    assert row_multiset(unwide.check_superkey(empty_df, "a")) == row_multiset(
        [("a", 0, 0, 0, 0, True)]
    )
    assert row_multiset(unwide.validate_fds(empty_df, [FD("a", "b")])) == row_multiset(
        [("a", "b", 0, 0, 0, True)]
    )
    assert row_multiset(
        unwide.validate_mvds(empty_df, [MVD("a", "b")])
    ) == row_multiset([("a", "b", 0, 0, 0, True)])


def test_distinct_counts_handle_nulls_signed_zero_and_dst(spark, table):
    # Both timestamps are 01:30 in New York on the night that daylight saving time ends.
    early, late = (
        datetime(2024, 11, 3, hour, 30, tzinfo=timezone.utc) for hour in (5, 6)
    )
    df = table(
        "s string, t string, x double, xs array<int>, at timestamp",
        [("ab", None, 0.0, [1, None], early), (None, "ab", -0.0, [None, 1], late)],
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        report = unwide.check_superkeys(df, [("s", "t"), "x", "xs", "at"]).collect()
        conflicts = unwide.explain_violations(df, [FD("x", ["at", "xs"])]).collect()
    assert [row.n_groups for row in report] == [2, 1, 2, 2]
    assert [(row.determinant_value, row.n_values) for row in conflicts] == [
        ("0.0", 2)
    ] * 2


def test_composite_determinant_values_are_formatted_as_json(table):
    df = table("a int, b string, c string", [(1, None, "Hall A"), (1, None, "halla")])
    report = unwide.explain_violations(df, [FD(["a", "b"], "c"), FD("a", "c")])
    expected = [('["1",null]', "spelling"), ("1", "spelling")]
    assert row_multiset(report.select("determinant_value", "cause")) == row_multiset(
        expected
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: unwide.validate_fds(df, [FD("a", "A")]),
        lambda df: unwide.validate_mvds(df, [MVD("a", "missing")]),
        lambda df: unwide.check_superkey(df, "missing"),
        lambda df: unwide.add_surrogate_key(df, "missing", "id"),
    ],
)
def test_rejects_unknown_columns_before_reading_rows(spark, operator):
    unreadable_df = spark.range(1).select(
        F.raise_error("was read").cast("int").alias("a")
    )
    with pytest.raises(ValueError, match="unknown columns"):
        operator(unreadable_df)


def test_rejects_column_names_that_differ_only_by_case(spark):
    with pytest.raises(ValueError, match="differ only by case"):
        unwide.project_distinct(spark.range(1).selectExpr("id AS a", "id AS A"), "a")
