"""Dense integer surrogate keys, and the junction and lookup tables built on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import col, cols, has_null, max_or_zero, require_columns
from unwide.model import ColumnNames, ForeignKey, Relation, names, table_names
from unwide.operators.project import project_distinct
from unwide.operators.skew import lookup_join, null_safe_join
from unwide.runtime import checkpoint_eagerly

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def add_surrogate_key(
    df: DataFrame, order_by: ColumnNames, key_name: str, start: int = 1
) -> DataFrame:
    """Prepend a surrogate key column that numbers the rows consecutively from ``start``.

    Rows are sorted ascending by ``order_by`` and then by the other columns, nulls last, so the keys
    are deterministic. A global window would run in a single task, so each range partition is
    numbered independently and offset by the sizes of the preceding partitions. Spark samples the
    range bounds, so the sorted rows are checkpointed before they are counted.
    """
    require_columns(df, names(order_by))
    if key_name.lower() in map(str.lower, df.columns):
        raise ValueError(f"the table already has a column {key_name!r}")
    sort_order = [
        column.asc_nulls_last()
        for column in cols(names([*names(order_by), *df.columns]))
    ]
    sorted_df = checkpoint_eagerly(
        df.orderBy(*sort_order).withColumn("__id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("__id", _POSITION_BITS).cast("int")
    position = F.col("__id").bitwiseAND((1 << _POSITION_BITS) - 1)

    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    partition_offset = F.get(
        F.expr(f"array({','.join(f'{n}L' for n in offsets)})"), partition_id
    )
    return sorted_df.select(
        (partition_offset + position).alias(key_name), *cols(df.columns)
    )


def junction_table(
    df: DataFrame,
    entity_keys: Sequence[ColumnNames],
    key_name: str,
    fk_suffix: str = "_fk",
    attributes: ColumnNames = (),
) -> Relation:
    """Build a junction table of distinct entity key combinations with surrogate key ``key_name``.

    Each entity key gets ``fk_suffix`` and a foreign key to the table built by ``extract_entities``.
    ``attributes`` are extra columns that describe the relationship rather than any single entity.
    """
    keys = [names(key) for key in entity_keys]
    fk_names = {column: column + fk_suffix for key in keys for column in key}
    attribute_names = names(attributes)
    links = project_distinct(df, [*fk_names, *attribute_names]).toDF(
        *fk_names.values(), *attribute_names
    )
    foreign_keys = tuple(
        ForeignKey(tuple(fk_names[column] for column in key), parent, key)
        for key, parent in zip(keys, table_names(keys))
    )
    return Relation(
        add_surrogate_key(links, links.columns, key_name), (key_name,), foreign_keys
    )


def build_key_lookup(
    df: DataFrame, natural_key: ColumnNames, key_name: str
) -> DataFrame:
    """Assign surrogate keys to distinct, null-free ``natural_key`` values in ascending order."""
    distinct_keys = project_distinct(df, natural_key).filter(
        ~has_null(names(natural_key))
    )
    return add_surrogate_key(distinct_keys, natural_key, key_name)


def rekey(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Replace each named column with its ``build_key_lookup`` surrogate key, preserving nulls."""
    rekeyed = df
    for column, lookup_df in lookups.items():
        rekeyed = lookup_join(rekeyed, lookup_df, column, keys_from=df)
    return rekeyed.select(
        *cols(lookups[c].columns[0] if c in lookups else c for c in df.columns)
    )


def new_surrogate_keys(
    lookup_df: DataFrame, incoming_df: DataFrame, order_by: ColumnNames
) -> DataFrame:
    """Return the rows to append to ``lookup_df`` for new natural keys in ``incoming_df``.

    ``lookup_df`` is an existing ``build_key_lookup`` table. New keys continue its sequence in order
    of first occurrence by ``order_by``.
    """
    key_name, *natural_key = lookup_df.columns
    require_columns(incoming_df, natural_key, names(order_by))
    first_seen = (
        incoming_df.filter(~has_null(natural_key))
        .groupBy(*cols(natural_key))
        .agg(F.min(F.struct(*cols(names(order_by)))).alias("__arrival"))
    )
    new_keys = null_safe_join(first_seen, lookup_df, natural_key, "left_anti")
    max_key = lookup_df.agg(max_or_zero(col(key_name))).first()[0]
    return add_surrogate_key(new_keys, "__arrival", key_name, start=max_key + 1).drop(
        "__arrival"
    )
