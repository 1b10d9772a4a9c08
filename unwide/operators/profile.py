"""Data profiling for schema design: column types, redundancy and relationship cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from unwide.functions import columns as C
from unwide.functions import values as V
from unwide.functions.digests import cell_hashes
from unwide.functions.sql_types import VARCHAR_LENGTH, byte_size, sql_type
from unwide.inference import group_by_determinant
from unwide.model import FD, ColumnNames, Columns, label, names
from unwide.operators.clustering import HOME, split_clustered_and_hot
from unwide.operators.codes import BitPacker, encode
from unwide.operators.stacking import (
    RULE,
    labeled_union,
    build_rule_report,
    stack_values,
    union_all,
)
from unwide.runtime import ensure_parallelism, compute_summary, task_slots

PAIRS_PER_TASK = 3_000_000

_SPARK_TYPES = {
    "INT": "int",
    "BIGINT": "bigint",
    "FLOAT": "double",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
}
_VALUE_COLUMNS = {
    "int": "bigint",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "string": "string",
}


def profile_types(df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Report each column's ``sql_type``, ``max_length`` as a string and ``n_nulls``.

    A string column gets the first of INT, BIGINT, FLOAT, DATE, DATETIME, VARCHAR and TEXT that
    fits every value losslessly, so ``007`` stays a string. ``date_formats`` adds Spark date
    patterns to ``M/d/yyyy`` and ``yyyy-MM-dd``. Other columns keep their declared type.
    """
    rows, (value_column,), _ = stack_values(df, [(name,) for name in df.columns])
    value = F.col(value_column)
    format_checks = [
        F.try_to_timestamp(value, F.lit(fmt)).isNotNull() for fmt in date_formats
    ]
    type_checks = {
        "INT": F.coalesce(
            V.parse_integer(value).between(-(2**31), 2**31 - 1), F.lit(False)
        ),
        "BIGINT": V.parse_integer(value).isNotNull(),
        "FLOAT": V.is_decimal_number(value),
        "DATE": C.any_of([V.is_date(value), *format_checks]),
        "DATETIME": V.is_date_time(value),
    }
    stats = rows.groupBy(RULE).agg(
        C.max_or_zero(F.length(value)).alias("max_length"),
        F.count_if(value.isNull()).alias("n_nulls"),
        *[
            F.bool_and(F.when(value.isNotNull(), check)).alias(name)
            for name, check in type_checks.items()
        ],
    )
    string_columns = C.columns_of_type(df, StringType)
    declared_types = [
        None if field.name in string_columns else sql_type(field.dataType)
        for field in df.schema
    ]
    inferred_type = F.coalesce(
        F.col("declared").cast("string"),
        *[F.when(F.col(name), name) for name in type_checks],
        F.when(
            F.col("max_length") <= VARCHAR_LENGTH,
            sql_type(StringType(), VARCHAR_LENGTH),
        ),
        F.lit(sql_type(StringType())),
    )
    report = build_rule_report(stats, column_name=df.columns, declared=declared_types)
    return report.select(
        "column_name", inferred_type.alias("sql_type"), "max_length", "n_nulls"
    )


def cast_to_profiled_types(df: DataFrame) -> DataFrame:
    """Cast string columns to the types inferred by ``profile_types``. FLOAT becomes double."""
    string_columns = C.columns_of_type(df, StringType)
    profiles = (
        profile_types(df.select(*C.cols(string_columns))).collect()
        if string_columns
        else []
    )

    def cast_value(value: Column, dtype: str) -> Column:
        direct_cast = value.try_cast(_SPARK_TYPES[dtype])
        return (
            F.coalesce(V.parse_month_day_year(value), direct_cast)
            if dtype == "DATE"
            else direct_cast
        )

    return df.withColumns(
        {
            name: cast_value(C.col(name), dtype)
            for name, dtype, *_ in profiles
            if dtype in _SPARK_TYPES
        }
    )


def typed_value_counts(df: DataFrame) -> DataFrame:
    """Count ``n_rows`` per value, including null, in each column of a table with profiled types.

    Each row has the ``column_name``, its ``inferred_type``, and the value in that type's column.
    """

    def build_value_struct(field: StructField) -> Column:
        field_type = field.dataType.simpleString()
        fields = {
            "column_name": F.lit(field.name),
            "inferred_type": F.lit(field_type.removesuffix("_ntz")),
        }
        for name, spark_type in _VALUE_COLUMNS.items():
            value = (
                C.col(field.name) if field_type in (name, spark_type) else F.lit(None)
            )
            fields[f"{name}_value"] = value.cast(spark_type)
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    unpivoted = df.select(F.inline(F.array(*map(build_value_struct, df.schema))))
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("n_rows"))


def measure_redundancy(df: DataFrame, fds: Sequence[FD]) -> DataFrame:
    """Report the bytes saved by moving each dependency's dependents to their own table.

    ``max_copies`` is the maximum number of rows that updating one entity currently touches.
    """
    C.require_columns(df, *[fd.columns for fd in fds])

    def sum_byte_sizes(columns: Sequence[str]) -> Column:
        return sum(
            (byte_size(C.col(n), df.schema[n].dataType) for n in columns), F.lit(0)
        )

    def compute_savings(fd: FD) -> DataFrame:
        entities = df.groupBy(*C.cols(fd.columns)).agg(F.count("*").alias("__copies"))
        bytes_before = C.total(sum_byte_sizes(fd.dependents) * F.col("__copies"))
        bytes_after = C.total(sum_byte_sizes(fd.columns))
        return entities.agg(
            F.count("*").alias("entity_rows"),
            bytes_before.alias("bytes_before"),
            bytes_after.alias("bytes_after"),
            (bytes_before - bytes_after).alias("bytes_saved"),
            C.max_or_zero("__copies").alias("max_copies"),
            (F.count("*") == F.count_distinct(F.struct(*C.cols(fd.lhs)))).alias(
                "holds"
            ),
        )

    return labeled_union(
        "determinant",
        {label(fd.lhs): compute_savings(fd) for fd in group_by_determinant(fds)},
    )


def classify_relationships(df: DataFrame, cols: ColumnNames | None = None) -> DataFrame:
    """Classify each pair of columns as ``1:1``, ``1:N``, ``N:1`` or ``M:N``.

    Each pair's distinct combinations are computed once and reused for both directions.
    """
    columns = names(df.columns if cols is None else cols)
    C.require_columns(df, columns)
    pairs = list(combinations(columns, 2))
    if not pairs:
        raise ValueError("at least two columns are needed")
    is_side_a, is_side_b = (F.col("side") == side for side in (0, 1))
    counts = (
        _partner_counts(df, columns, pairs)
        .groupBy(RULE)
        .agg(
            F.sum(F.when(is_side_a, F.col("total"))).alias("n_pairs"),
            F.max(F.when(is_side_a, F.col("most"))).alias("max_b_per_a"),
            F.max(F.when(is_side_b, F.col("most"))).alias("max_a_per_b"),
        )
    )
    counts = compute_summary(df, counts)
    many_b = F.col("max_b_per_a") > 1
    many_a = F.col("max_a_per_b") > 1
    relationship = (
        F.when(many_a & many_b, "M:N")
        .when(many_b, "1:N")
        .when(many_a, "N:1")
        .otherwise("1:1")
    )
    report = build_rule_report(
        counts, column_a=[a for a, _ in pairs], column_b=[b for _, b in pairs]
    )
    return report.withColumn("relationship", relationship)


def _partner_counts(df: DataFrame, columns: Columns, pairs: list[Columns]) -> DataFrame:
    """Return partial fan-out sums (``total``) and maxima (``most``) per ``RULE`` and ``side``.

    A value's fan-out is the number of distinct values it occurs with in the pair's other column.

    Each row is shuffled once per column rather than once per pair: it is partitioned by that
    column's value and carries the codes of all lower-cardinality columns. That value's fan-out is
    computed within its partition, so only the lower-cardinality side's counts need to be summed
    across tasks.
    """
    estimates = [F.approx_count_distinct(h, 0.1) for h in cell_hashes(df, columns, 0)]
    n_rows, *cardinalities = df.agg(F.count("*"), *estimates).first()
    ranked = sorted(columns, key=dict(zip(columns, cardinalities)).get)
    rows, codes, bits = encode(
        ensure_parallelism(df.select(*C.cols(ranked))), ranked, sorted(cardinalities)
    )
    packer = BitPacker(bits[:-1])
    key_index = F.col("leader")
    exploded = rows.withColumn(
        "leader", F.explode(F.lit(list(range(1, len(ranked)))))
    ).select(
        key_index,
        F.get(F.array(*codes), key_index).alias("own"),
        *packer.pack(codes[:-1], key_index),
    )
    n_tasks = max(
        task_slots(df.sparkSession), -(-n_rows * len(pairs) // PAIRS_PER_TASK)
    )
    clustered, hot_rows = split_clustered_and_hot(
        exploded, F.xxhash64("leader", "own"), n_tasks
    )

    def unpivot_pairs(packed_df: DataFrame, *partition_columns: str) -> DataFrame:
        other_codes = F.posexplode(packer.unpack(key_index)).alias("at", "other")
        stack_sql = (
            "stack(2, leader, at, own, at, leader, other) AS (position, partner, value)"
        )
        return (
            packed_df.select(*partition_columns, key_index, "own", other_codes)
            .distinct()
            .selectExpr(*partition_columns, stack_sql)
        )

    # Only partial counts need the value as a merge key. It is null for counts that are final.
    merge_key = F.when(F.col("position") < F.col("partner"), F.col("value"))
    counts = (
        unpivot_pairs(clustered, HOME)
        .groupBy(HOME, "position", "partner", "value")
        .count()
    )
    counts = counts.drop(HOME).withColumn("value", merge_key)
    max_fanout = F.when(F.col("value").isNull(), F.max("count")).otherwise(
        F.sum("count")
    )

    # Encode each (column, partner) as 2 * pair index + the column's side in that pair.
    side_ids = {
        pair[::step]: 2 * i + (step < 0)
        for i, pair in enumerate(pairs)
        for step in (1, -1)
    }
    id_matrix = [
        [side_ids.get((column, partner), -1) for partner in ranked] for column in ranked
    ]
    side_id = F.get(C.int_array_at(id_matrix, "position"), "partner")
    return (
        union_all([counts, unpivot_pairs(hot_rows).withColumn("count", F.lit(1))])
        .groupBy("position", "partner", "value")
        .agg(F.sum("count").alias("total"), max_fanout.alias("most"))
        .select(
            F.shiftright(side_id, 1).alias(RULE),
            (side_id % 2).alias("side"),
            "total",
            "most",
        )
    )
