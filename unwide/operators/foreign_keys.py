"""Foreign keys: count orphan rows, flag violations and discover candidate foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from unwide.functions.columns import (
    col,
    cols,
    columns_of_type,
    has_null,
    literal_at,
    require_columns,
    total,
)
from unwide.functions.digests import digest
from unwide.model import ColumnNames, Decomposition, names
from unwide.operators.skew import lookup_join
from unwide.operators.stacking import union_all
from unwide.runtime import report_frame

_REPORT_SCHEMA = (
    "child string, foreign_key string, child_rows bigint, orphan_rows bigint, "
    "orphan_values bigint, null_orphan_rows bigint, holds boolean"
)


@dataclass(frozen=True, eq=False)
class Link:
    """A foreign key from child ``columns`` to ``parent``, by default with the same column names."""

    columns: ColumnNames
    parent: DataFrame
    parent_columns: ColumnNames | None = None

    @property
    def parent_values(self) -> DataFrame:
        """The referenced parent columns, renamed to match the child columns."""
        parent_cols = names(self.parent_columns or self.columns)
        require_columns(self.parent, parent_cols)
        return self.parent.select(*cols(parent_cols)).toDF(*names(self.columns))


def count_orphans(child_df: DataFrame, foreign_key: Link) -> DataFrame:
    """Return a one-row summary of the child rows and key values missing from the parent.

    Matching is null-safe: a null in the child requires a null in the parent. Both sides are
    aggregated to one row per key in a single shuffle, which avoids a potentially skewed join.
    """
    key_cols = names(foreign_key.columns)
    require_columns(child_df, key_cols)
    union_df = child_df.select(
        *cols(key_cols), F.lit(False).alias("__in_parent")
    ).union(foreign_key.parent_values.withColumn("__in_parent", F.lit(True)))
    key_counts_df = union_df.groupBy(*cols(key_cols)).agg(
        F.count_if(~F.col("__in_parent")).alias("__rows"),
        F.bool_or("__in_parent").alias("__in_parent"),
    )
    is_orphan = ~F.col("__in_parent")
    return key_counts_df.agg(
        total("__rows").alias("child_rows"),
        total(F.when(is_orphan, F.col("__rows"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
        total(F.when(is_orphan & has_null(key_cols), F.col("__rows"))).alias(
            "null_orphan_rows"
        ),
        (F.count_if(is_orphan) == 0).alias("holds"),
    )


def check_foreign_keys(decomposition: Decomposition) -> DataFrame:
    """Run ``count_orphans`` for every ``foreign_key`` of every ``child`` table."""
    reports = [
        count_orphans(
            relation.df,
            Link(key.columns, decomposition[key.parent].df, key.parent_columns),
        ).select(F.lit(name).alias("child"), F.lit(str(key)).alias("foreign_key"), "*")
        for name, relation in decomposition.items()
        for key in relation.foreign_keys
    ]
    spark = next(iter(decomposition.values())).df.sparkSession
    return union_all(reports or [report_frame(spark, [], _REPORT_SCHEMA)])


def flag_foreign_key_violations(
    df: DataFrame, foreign_keys: Mapping[str, Link], output_col: str
) -> DataFrame:
    """Add the array ``output_col``, listing in order the ``foreign_keys`` that each row violates.

    As in SQL, a row with a null in any column of a foreign key satisfies that constraint.
    """
    flagged_df, violation_exprs = df, []
    for i, (fk_name, foreign_key) in enumerate(foreign_keys.items()):
        key_cols = names(foreign_key.columns)
        match_col = f"__found{i}"
        require_columns(df, key_cols)
        parent_keys_df = foreign_key.parent_values.distinct().withColumn(
            match_col, F.lit(True)
        )
        flagged_df = lookup_join(flagged_df, parent_keys_df, key_cols, keys_from=df)
        violation_exprs.append(
            F.when(F.col(match_col).isNull() & ~has_null(key_cols), fk_name)
        )
    violations = F.array_compact(F.array(*violation_exprs)).cast("array<string>")
    return flagged_df.select(*cols(df.columns), violations.alias(output_col))


def discover_foreign_keys(
    tables: Mapping[str, DataFrame],
    min_percent: int = 90,
    types: Sequence[type] = (StringType, LongType, IntegerType),
) -> DataFrame:
    """Find columns with at least ``min_percent`` of their distinct values in another table's column.

    Only columns of the same type are compared, and nulls are ignored. All values are shuffled once
    and aggregated into the set of columns containing each (Kruse, Papenbrock and Naumann, 2015).
    Identical sets are grouped and counted before being exploded into column pairs.
    """
    catalog, value_dfs = [], []
    for table, df in tables.items():
        value_exprs = []
        for name in columns_of_type(df, *types):
            value = F.struct(
                F.lit(len(catalog)).alias("column"), *digest(df, [name], "value")
            )
            value_exprs.append(F.when(col(name).isNotNull(), value))
            catalog.append(
                (table, f"{table}.{name}", df.schema[name].dataType.simpleString())
            )
        if value_exprs:
            value_dfs.append(df.select(F.inline(F.array(*value_exprs))).dropna())
    if not catalog:
        raise ValueError("the tables have no column of the chosen types")
    table_names, qualified_names, column_types = zip(*catalog)

    column_info = F.struct("column", (F.col("count") > 1).alias("repeats"))
    overlaps_df = (
        union_all(value_dfs)
        .groupBy("column", "value0", "value1")
        .count()
        .groupBy(literal_at(column_types, "column"), "value0", "value1")
        .agg(F.sort_array(F.collect_list(column_info)).alias("holders"))
        .groupBy("holders")
        .count()
        .select(F.explode("holders.column").alias("child"), "holders", "count")
        .select("child", F.inline("holders").alias("parent", "repeats"), "count")
        .groupBy("child", "parent")
        .agg(
            F.sum("count").alias("matched_values"),
            F.bool_or("repeats").alias("repeats"),
        )
    )
    # A column's overlap with itself equals its distinct count, so the max gives child_values.
    stats_df = overlaps_df.selectExpr(
        "child",
        "parent",
        "max(matched_values) OVER (PARTITION BY child) AS child_values",
        "matched_values",
        "NOT bool_or(repeats) OVER (PARTITION BY parent) AS parent_unique",
    )
    return (
        stats_df.filter(
            literal_at(table_names, "child") != literal_at(table_names, "parent")
        )
        .filter(100 * F.col("matched_values") >= min_percent * F.col("child_values"))
        .withColumns(
            {side: literal_at(qualified_names, side) for side in ("child", "parent")}
        )
    )
