"""First normal form (1NF): detect, split and flatten delimited lists and nested columns."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from unwide.functions import columns as C
from unwide.functions.text import (
    item_count,
    split_trimmed_items,
    split_raw_items,
    trim_space,
)
from unwide.model import (
    ColumnNames,
    Columns,
    Decomposition,
    ForeignKey,
    Relation,
    names,
    without,
)
from unwide.operators.project import project_distinct
from unwide.operators.stacking import RULE, build_rule_report
from unwide.runtime import shuffle_partition_count

# A row that explodes into more output rows than this is distributed across multiple tasks.
MAX_FANOUT_PER_TASK = 1_000_000


def _text_columns(df: DataFrame, cols: ColumnNames | None) -> Columns:
    string_cols = C.columns_of_type(df, StringType)
    target_cols = names(string_cols if cols is None else cols)
    C.require_columns(df, target_cols)
    if without(target_cols, string_cols):
        raise ValueError(
            f"only text columns can hold separated lists: {without(target_cols, string_cols)}"
        )
    return target_cols


def detect_multivalued(
    df: DataFrame, cols: ColumnNames | None = None, sep: str = ","
) -> DataFrame:
    """Report each string column's number of values containing ``sep`` and maximum item count."""
    target_cols = _text_columns(df, cols)
    sizes = F.array(*[item_count(c, sep) for c in C.cols(target_cols)]).cast(
        "array<bigint>"
    )
    counts_df = (
        df.select(F.posexplode(sizes).alias(RULE, "items"))
        .groupBy(RULE)
        .agg(
            F.count("items").alias("n_cells"),
            F.count_if(F.col("items") > 1).alias("comma_cells"),
            C.max_or_zero("items").alias("max_items"),
        )
    )
    report_df = build_rule_report(counts_df, column_name=target_cols)
    return report_df.withColumn("is_multivalued", F.col("comma_cells") > 0)


def multivalued_columns(
    df: DataFrame, cols: ColumnNames | None = None, sep: str = ","
) -> Columns:
    """Return the string columns where any value contains ``sep``. Free text can also match."""
    target_cols = _text_columns(df, cols)
    if not target_cols:
        return ()
    flags = df.agg(*[F.bool_or(c.contains(sep)) for c in C.cols(target_cols)]).first()
    return tuple(
        name for name, has_separator in zip(target_cols, flags) if has_separator
    )


def split_multivalued(
    df: DataFrame, cols: ColumnNames | None = None, sep: str = ","
) -> DataFrame:
    """Split ``cols`` into arrays of trimmed items. The columns are auto-detected by default."""
    target_cols = (
        multivalued_columns(df, sep=sep) if cols is None else _text_columns(df, cols)
    )
    return df.withColumns(
        {name: split_trimmed_items(C.col(name), sep) for name in target_cols}
    )


def to_1nf(df: DataFrame, multivalued: ColumnNames = (), sep: str = ",") -> DataFrame:
    """Flatten arrays, maps, structs and ``multivalued`` string columns until all values are atomic.

    Multiple collections in a row produce the Cartesian product of their elements. No rows are
    dropped: a null or empty collection yields one null element. An array keeps its column name, a
    map becomes ``<name>_key`` and ``<name>_value``, and a struct becomes ``<name>_<field>``.
    """
    flat_df = split_multivalued(df, multivalued, sep)
    while C.columns_of_type(flat_df, *C.NESTED_TYPES):
        flat_df = _flatten_structs(_explode_collections(flat_df))
        C.require_columns(flat_df)
    return flat_df


def flat_key(df: DataFrame, key: ColumnNames, multivalued: ColumnNames = ()) -> Columns:
    """Return the key after ``to_1nf``: ``key`` plus every column derived from a collection."""
    key_cols = names(key) + names(multivalued)

    def get_keys(name: str, data_type: DataType, in_key: bool) -> list[str]:
        if isinstance(data_type, ArrayType):
            return get_keys(name, data_type.elementType, True)
        if isinstance(data_type, MapType):
            entry = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return get_keys(name, entry, True)
        if isinstance(data_type, StructType):
            return [
                n
                for f in data_type
                for n in get_keys(f"{name}_{f.name}", f.dataType, in_key)
            ]
        return [name] if in_key or name in key_cols else []

    return tuple(
        n for f in df.schema for n in get_keys(f.name, f.dataType, f.name in key_cols)
    )


def fanout(sizes: list[Column], result_type: str) -> Column:
    """Return the exploded row count for collections of these sizes. Null or empty counts as 1."""
    factors = [F.greatest(size, F.lit(1)).cast(result_type) for size in sizes]
    return reduce(mul, factors, F.lit(1).cast(result_type))


def _explode_collections(df: DataFrame) -> DataFrame:
    map_cols = C.columns_of_type(df, MapType)
    df = df.withColumns({name: F.map_entries(C.col(name)) for name in map_cols})
    array_cols = C.columns_of_type(df, ArrayType)

    def explode(input_df: DataFrame, name: str) -> DataFrame:
        return input_df.withColumn(name, F.explode_outer(C.col(name)))

    if len(array_cols) < 2:
        return reduce(explode, array_cols, df)
    is_skewed = (
        fanout([F.size(c) for c in C.cols(array_cols)], "double") > MAX_FANOUT_PER_TASK
    )
    skewed_df = df.filter(is_skewed)
    for name in array_cols[:-1]:
        skewed_df = explode(skewed_df, name).repartition(
            shuffle_partition_count(df.sparkSession)
        )
    return reduce(explode, array_cols, df.filter(~is_skewed)).union(
        explode(skewed_df, array_cols[-1])
    )


def _flatten_structs(df: DataFrame) -> DataFrame:
    exprs = []
    for field in df.schema:
        column = C.col(field.name)
        if isinstance(field.dataType, StructType):
            exprs += [
                column[name].alias(f"{field.name}_{name}")
                for name in field.dataType.names
            ]
        else:
            exprs.append(column)
    return df.select(*exprs)


def explode_with_positions(
    df: DataFrame, multivalued: ColumnNames, sep: str = ","
) -> DataFrame:
    """Explode delimited lists like ``to_1nf``, adding a 1-based ``<name>_position`` for each item.

    This is stateless and needs no shuffle, so it also works on streaming DataFrames.
    """
    for name in _text_columns(df, multivalued):
        items = F.posexplode_outer(split_raw_items(C.col(name), sep)).alias(
            "__index", "__item"
        )
        df = df.select("*", items).withColumns(
            {
                name: trim_space(F.col("__item")),
                f"{name}_position": F.zeroifnull("__index") + 1,
            }
        )
        df = df.drop("__index", "__item")
    return df


def forecast_growth(
    df: DataFrame, multivalued: ColumnNames = (), sep: str = ","
) -> DataFrame:
    """Return the input row count and expected flattened row count for each ``fanout`` value.

    A row's fanout is the product of the sizes of its delimited lists and top-level collections.
    """
    sizes = [item_count(c, sep) for c in C.cols(_text_columns(df, multivalued))]
    sizes += [F.size(c) for c in C.cols(C.columns_of_type(df, ArrayType, MapType))]
    return (
        df.groupBy(fanout(sizes, "bigint").alias("fanout"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("flat_rows", F.col("fanout") * F.col("n_rows"))
    )


def to_child_tables(
    df: DataFrame, key: ColumnNames, multivalued: ColumnNames, sep: str = ","
) -> Decomposition:
    """Normalize to 1NF with one child table per list column, avoiding a Cartesian product.

    ``parent_table`` holds the remaining columns. Each list column becomes ``<name>_table``, with
    the key, each distinct ``item`` and its ``first_position`` across that key's lists.
    """
    key = names(key)
    list_cols = _text_columns(df, multivalued)
    C.require_columns(df, key)
    tables = {
        "parent_table": Relation(
            project_distinct(df, without(df.columns, list_cols)), key
        )
    }
    for name in list_cols:
        items = F.posexplode(split_raw_items(C.col(name), sep)).alias(
            "__index", "__item"
        )
        child_df = (
            df.select(*C.cols(key), items)
            .groupBy(*C.cols(key), trim_space(F.col("__item")).alias("item"))
            .agg((F.min("__index") + 1).alias("first_position"))
        )
        foreign_key = ForeignKey(key, "parent_table", key)
        tables[f"{name}_table"] = Relation(child_df, (*key, "item"), (foreign_key,))
    return Decomposition(tables)
