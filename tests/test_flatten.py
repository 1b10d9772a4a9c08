"""Tests for multivalued columns, nested type flattening and string parsing."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

import unwide
from tests.brute_force import row_multiset
from unwide.functions.values import json_kind, parse_month_day_year
from unwide.operators import flatten


def test_split_multivalued_trims_only_surrounding_unicode_whitespace(table):
    cells = [
        "a, b,,a",
        "\tx  y\xa0,\N{IDEOGRAPHIC SPACE}z\r\n",
        "",
        None,
        "\N{ZERO WIDTH SPACE}",
    ]
    expected = [
        ["a", "b", "", "a"],
        ["x  y", "z"],
        [""],
        None,
        ["\N{ZERO WIDTH SPACE}"],
    ]
    df = table("cell string, plain string", [(cell, " as is ") for cell in cells])
    assert row_multiset(unwide.split_multivalued(df)) == row_multiset(
        [(items, " as is ") for items in expected]
    )


def test_separators_are_matched_literally(table):
    df = table("cell string", [("a.b || c||",)])
    assert unwide.split_multivalued(df, sep="||").first().cell == ["a.b", "c", ""]
    assert tuple(unwide.detect_multivalued(df, sep="||").first()) == (
        "cell",
        1,
        1,
        3,
        True,
    )


def test_delimited_lists_require_string_columns(table):
    numeric_df = table("n int", [(1,)])
    assert unwide.detect_multivalued(numeric_df).isEmpty()
    with pytest.raises(ValueError, match="only text columns"):
        unwide.to_1nf(numeric_df, "n")


def test_to_1nf_flattens_nested_types_without_dropping_rows(table):
    df = table(
        "id int, s struct<x int, ys array<int>>, m map<string, array<int>>",
        [
            (1, {"x": 5, "ys": [1, None]}, {"k": [7, 7]}),
            (2, None, {}),
            (3, {"x": 6, "ys": []}, None),
        ],
    )
    flat_df = unwide.to_1nf(df)
    assert flat_df.columns == ["id", "s_x", "s_ys", "m_key", "m_value"]
    assert flatten.flat_key(df, "id") == ("id", "s_ys", "m_key", "m_value")
    exploded_rows = [(1, 5, 1, "k", 7), (1, 5, None, "k", 7)] * 2
    assert row_multiset(flat_df) == row_multiset(
        [*exploded_rows, (2, None, None, None, None), (3, 6, None, None, None)]
    )


def test_high_fanout_row_is_exploded_across_partitions(table, monkeypatch):
    monkeypatch.setattr(flatten, "MAX_FANOUT_PER_TASK", 100)
    values = list(range(40))
    flat_df = unwide.to_1nf(
        table("xs array<int>, ys array<int>", [(values, values), ([-1], None)])
    )
    assert row_multiset(flat_df) == row_multiset(
        [(-1, None), *[(x, y) for x in values for y in values]]
    )
    assert (
        flat_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 400
    )


def test_stringify_preserves_other_columns_and_nulls_by_default(table):
    df = table("a int, b int", [(-1, 2), (None, 3)])
    assert row_multiset(unwide.stringify(df, "a")) == row_multiset(
        [("-1", 2), (None, 3)]
    )


def test_large_value_set_is_split_into_sorted_chunks(table, as_if_large):
    df = table("k int, v int", [(1, v or None) for v in range(7)] * 2 + [(None, 5)])
    expected = [
        (1, 1, [None, 1, 2], 3),
        (1, 2, [3, 4, 5], 3),
        (1, 3, [6], 1),
        (None, 1, [5], 1),
    ]
    assert row_multiset(
        unwide.value_sets(df, "k", "v", values_per_row=3)
    ) == row_multiset(expected)


def test_profile_types_infers_types_that_fit_all_values(table):
    cases = [
        ("INT", ["0", "-2147483648"]),
        ("BIGINT", ["1", "2147483648"]),
        ("FLOAT", ["9223372036854775808", "-0.50"]),
        ("DATE", ["2/29/2024", "2023-01-31"]),
        ("DATETIME", ["2024-03-10 02:30:00", None]),
        ("VARCHAR(255)", ["007", "1"]),
        ("VARCHAR(255)", ["1\n", "1"]),
        ("VARCHAR(255)", ["2/29/2023", "1/1/2023"]),
        ("VARCHAR(255)", ["2023-02-30 10:00:00", None]),
        ("VARCHAR(255)", ["2023-02-03 24:00:00", None]),
        ("VARCHAR(255)", [None, None]),
        ("VARCHAR(255)", ["\N{GRINNING FACE}" * 255, ""]),
        ("TEXT", ["x" * 256, ""]),
    ]
    schema = ", ".join(f"c{i} string" for i in range(len(cases)))
    report = unwide.profile_types(table(schema, zip(*[values for _, values in cases])))
    assert [row.sql_type for row in report.collect()] == [
        sql_type for sql_type, _ in cases
    ]


def test_profile_types_preserves_existing_types_and_accepts_custom_date_formats(table):
    df = table("n bigint, day string", [(1, "31.12.2024")])
    report = unwide.profile_types(df, date_formats=["dd.MM.yyyy"])
    assert [row.sql_type for row in report.collect()] == ["BIGINT", "DATE"]


def test_cast_to_profiled_types_preserves_values(table):
    rows = [("7", "007", "1/2/2024", "1.5"), (None, "8", "2024-03-04", "2")]
    typed_df = unwide.cast_to_profiled_types(
        table("n string, zip string, day string, x string", rows)
    )
    assert row_multiset(typed_df) == row_multiset(
        [(7, "007", date(2024, 1, 2), 1.5), (None, "8", date(2024, 3, 4), 2)]
    )


def test_date_parsing_is_strict(table):
    expected = {"02/9/2024": date(2024, 2, 9), "10/10/1582": date(1582, 10, 10)}
    invalid_dates = [
        "2/30/2024",
        "13/1/2024",
        "1/1/24",
        " 1/1/2024",
        "1/1/0000",
        "1/1/2024x",
    ]
    expected |= dict.fromkeys(invalid_dates)
    df = table("text string", [(text,) for text in expected])
    assert (
        dict(df.select("text", parse_month_day_year(F.col("text"))).collect())
        == expected
    )


def test_json_kind_matches_strict_parser(table):
    def reference_json_kind(text):
        try:
            value = json.loads(text, parse_constant=int)
        except ValueError:
            return None
        kinds = {
            int: "number",
            float: "number",
            str: "string",
            bool: "boolean",
            list: "array",
        }
        return {**kinds, dict: "object"}.get(type(value))

    valid = [" -1.5e3 ", '"a\\"]"', "true", "null", "[[], {}]", '{"a": 1, "a": 2}']
    valid.append(json.dumps("x\n" * 50_000))
    malformed = ["", " ", '{"a": ', "[1,]", '"open', "tru", "-", "1.", '{"a"}', "[1}"]
    nonstandard = ["01", "'a'", "NaN", "{a: 1}", '"tab\t"', "+1"]
    trailing_data = [
        "1 2",
        "1,2",
        "[1] x",
        "1] [",
        '1,"b":2',
        "1}]",
        "{}{}",
        "truefalse",
    ]
    texts = valid + malformed + nonstandard + trailing_data
    df = table("text string", [(text,) for text in texts])
    result = df.select("text", json_kind(F.col("text")))
    assert dict(result.collect()) == {text: reference_json_kind(text) for text in texts}
