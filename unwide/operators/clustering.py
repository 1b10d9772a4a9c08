"""Post-shuffle stacking for large tables.

When the left-hand sides of several rules share a column, their *cluster key*, partitioning by that
column co-locates each of their groups. A row is therefore shuffled once per cluster key instead of
once per rule, then stacked and counted within its partition. The task count scales with the number
of stacked rows, which keeps per-task memory constant. Rows with a hot (skewed) key value are instead
stacked map-side and partially aggregated before the shuffle. The choice of cluster keys and hot
values affects only performance, never the counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import col, hash_between, int_array_at, require_columns
from unwide.functions.digests import DIGEST_HALVES, cell_hashes, digest
from unwide.model import Columns, intersect_columns, names, without
from unwide.operators.project import project_distinct
from unwide.operators.skew import estimate_hot_keys
from unwide.operators.stacking import (
    RULE,
    Stacked,
    pivot_set_counts,
    stack_digests,
    union_all,
)
from unwide.runtime import fits_broadcast, compute_summary, task_slots, run_concurrently

# Internal columns for the index of a row's cluster key and the hash bucket of its key value.
LEADER, HOME = "__leader", "__home"

STACKED_ROWS_PER_TASK = 500_000

# A caller that reads one part at a time has at most this many copies of the table on disk.
CLUSTER_KEYS_PER_SHUFFLE = 3

# Enough buckets to balance the tasks, but few enough that the bucket IDs compress very well.
_BUCKETS_PER_TASK = 32

# Digests don't compress, so one only saves space when it replaces at least this many columns.
_MIN_COLUMNS_TO_BUNDLE = 3

_KEY, _RULES = "__key", "__rules"

RulesByClusterKey = Mapping[Columns, Sequence[int]]


def stack_clustered(
    df: DataFrame,
    lhs_sets: Sequence[Columns],
    rhs_sets: Sequence[Columns] = (),
    keep: Sequence[str] = (),
) -> list[Stacked]:
    """Run ``stack_digests`` in parts, keeping each left-hand-side group within a single part.

    Group each part separately by ``RULE`` and all of its ``lhs`` columns, then sum the results.
    """
    require_columns(df, *lhs_sets, *rhs_sets, keep)
    if not lhs_sets or df.isStreaming or fits_broadcast(df):
        return [stack_digests(df, lhs_sets, rhs_sets, keep)]
    rules_by_key = choose_cluster_keys(
        df, dict(enumerate(lhs_sets)), 1 if rhs_sets or keep else 2
    )
    return stack_by_cluster_key(df, rules_by_key, lhs_sets, rhs_sets, keep)


def choose_cluster_keys(
    df: DataFrame, lhs_sets: Mapping[int, Columns], min_rules: int = 1
) -> RulesByClusterKey:
    """Greedily assign rules to cluster keys, preferring columns that cover the most rules and rows.

    Rules that remain once no eligible column covers ``min_rules`` are assigned to the empty key.
    """
    candidates = intersect_columns(
        df.columns, [name for columns in lhs_sets.values() for name in columns]
    )
    pending, rules_by_key = dict(lhs_sets), {}
    fractions = (
        _estimate_non_hot_fractions(df, candidates)
        if candidates and len(pending) >= min_rules
        else {}
    )

    def get_covered_rules(name: str) -> list[int]:
        return [rule for rule, columns in pending.items() if name in columns]

    while eligible := [
        n
        for n in fractions
        if fractions[n] > 0.5 and len(get_covered_rules(n)) >= min_rules
    ]:
        best_col = max(
            eligible, key=lambda name: len(get_covered_rules(name)) * fractions[name]
        )
        rules_by_key[(best_col,)] = get_covered_rules(best_col)
        pending = {
            rule: columns
            for rule, columns in pending.items()
            if best_col not in columns
        }
    return {**rules_by_key, (): list(pending)}


def sort_by_cardinality(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Sort columns by estimated cardinality, descending. The first ones make good cluster keys."""
    hashes = cell_hashes(df, columns, 0)
    _, *cardinalities = df.agg(
        F.count("*"), *[F.approx_count_distinct(h, 0.2) for h in hashes]
    ).first()
    return sorted(columns, key=dict(zip(columns, cardinalities)).get, reverse=True)


def _estimate_non_hot_fractions(df: DataFrame, columns: Columns) -> dict[str, float]:
    """Estimate, for each column, the fraction of rows whose value is not a hot key."""
    # Encode the column index in the key so it can be recovered as key % len(columns).
    hashes = enumerate(cell_hashes(df, columns, 0))
    key = F.explode(
        F.array(*[F.shiftrightunsigned(h, 20) * len(columns) + i for i, h in hashes])
    )
    n_rows, hot_keys = run_concurrently(
        df.sparkSession, df.count, lambda: estimate_hot_keys(df, key)
    )
    fractions = dict.fromkeys(columns, 1.0)
    for hot_key, row_count in hot_keys.items():
        fractions[columns[hot_key % len(columns)]] -= row_count / n_rows
    return fractions


def stack_by_cluster_key(
    df: DataFrame,
    rules_by_key: RulesByClusterKey,
    lhs_sets: Sequence[Columns],
    rhs_sets: Sequence[Columns] = (),
    keep: Sequence[str] = (),
    distinct: bool = False,
    portion: tuple[float, float] = (0.0, 1.0),
) -> list[Stacked]:
    """Stack the rules in ``rules_by_key`` like ``stack_clustered``, using the given cluster keys.

    Each cluster key must be a subset of its rules' left-hand sides. If ``df`` has a ``LEADER``
    column, each row is stacked only for the rules of the cluster key with that index. With
    ``distinct``, duplicate rows count once. Each key value hashes to a fixed position between 0
    and 1, and ``portion`` selects the hash range to stack.
    """
    rule_groups = list(rules_by_key.values())
    active_ids = [key_id for key_id, rules in enumerate(rule_groups) if rules]
    clustered_ids = [
        key_id
        for key_id, key_cols in enumerate(rules_by_key)
        if key_cols and rule_groups[key_id]
    ]
    key_hashes = [
        F.xxhash64(F.hash(F.lit(repr(key))), *cell_hashes(df, key, 0))
        for key in rules_by_key
    ]
    payload, lhs_sets, rhs_sets = _build_shuffle_payload(
        df, rules_by_key, lhs_sets, rhs_sets, keep
    )
    if distinct:
        payload += digest(df, without(df.columns, [LEADER]))

    def build_keyed_rows(key_ids: Sequence[int]) -> DataFrame:
        if LEADER in df.columns:
            key_hash = F.coalesce(
                *[F.when(F.col(LEADER) == i, key_hashes[i]) for i in key_ids]
            )
            rows = df.filter(F.col(LEADER).isin(*key_ids)).withColumn(_KEY, key_hash)
        else:
            key_structs = [
                F.struct(F.lit(i).alias(LEADER), key_hashes[i].alias(_KEY))
                for i in key_ids
            ]
            rows = df.select("*", F.inline(F.array(*key_structs)))
        return (
            rows
            if portion == (0.0, 1.0)
            else rows.filter(hash_between(F.col(_KEY), *portion))
        )

    def stack_rows(rows: DataFrame, *bucket_cols: str) -> Stacked:
        rows = rows.distinct() if distinct else rows
        rows = rows.withColumn(_RULES, int_array_at(rule_groups, LEADER))
        rows, lhs, rhs = stack_digests(
            rows, lhs_sets, rhs_sets, [*keep, *bucket_cols], _RULES, not bucket_cols
        )
        return Stacked(rows, [*lhs, *bucket_cols], rhs)

    if not clustered_ids or fits_broadcast(df):
        return [stack_rows(build_keyed_rows(active_ids).select(LEADER, *payload))]

    row_counts, hot_keys = run_concurrently(
        df.sparkSession,
        lambda: dict(build_keyed_rows(clustered_ids).groupBy(LEADER).count().collect()),
        lambda: estimate_hot_keys(build_keyed_rows(clustered_ids), F.col(_KEY)),
    )
    is_hot = _key_isin(hot_keys)

    parts = []
    for key_ids in _batch_cluster_keys(clustered_ids, row_counts):
        n_stacked = sum(
            row_counts.get(key_id, 0) * len(rule_groups[key_id]) for key_id in key_ids
        )
        n_tasks = max(
            task_slots(df.sparkSession), -(-n_stacked // STACKED_ROWS_PER_TASK)
        )
        bucket = F.pmod(_KEY, F.lit(n_tasks * _BUCKETS_PER_TASK)).alias(HOME)
        rows = (
            build_keyed_rows(key_ids).filter(~is_hot).select(LEADER, bucket, *payload)
        )
        parts.append(stack_rows(rows.repartition(n_tasks, HOME), HOME))
    if hot_keys or active_ids != clustered_ids:
        unclustered_df = build_keyed_rows(active_ids).filter(
            is_hot | ~F.col(LEADER).isin(*clustered_ids)
        )
        parts.append(stack_rows(unclustered_df.select(LEADER, *payload)))
    return parts


def split_clustered_and_hot(
    df: DataFrame, key: Column, n_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-hot rows, repartitioned by a new ``HOME`` column, and unchanged hot rows.

    Aggregations on the first DataFrame that group by ``HOME`` need no further shuffle, even if they
    explode its rows. Hot values of ``key``, which must be a hash, are detected by sampling.
    """
    is_hot = _key_isin(estimate_hot_keys(df, key))
    keyed_df = df.withColumn(_KEY, key)
    bucket = F.pmod(_KEY, F.lit(n_tasks * _BUCKETS_PER_TASK))
    non_hot_df = keyed_df.filter(~is_hot).withColumn(HOME, bucket).drop(_KEY)
    return non_hot_df.repartition(n_tasks, HOME), keyed_df.filter(is_hot).drop(_KEY)


def _key_isin(keys: Collection[int]) -> Column:
    return (
        F.expr(f"{_KEY} IN ({','.join(f'{key}L' for key in keys)})")
        if keys
        else F.lit(False)
    )


def _batch_cluster_keys(
    key_ids: Iterable[int], row_counts: Mapping[int, int]
) -> list[list[int]]:
    """Batch keys, capping each batch at ``CLUSTER_KEYS_PER_SHUFFLE`` times the largest row count."""
    max_rows = CLUSTER_KEYS_PER_SHUFFLE * max(row_counts.values(), default=0)
    batches = [[]]
    for key_id in key_ids:
        if sum(row_counts.get(i, 0) for i in (*batches[-1], key_id)) > max_rows:
            batches.append([])
        batches[-1].append(key_id)
    return batches


def _build_shuffle_payload(
    df: DataFrame,
    rules_by_key: RulesByClusterKey,
    lhs_sets: Sequence[Columns],
    rhs_sets: Sequence[Columns],
    keep: Sequence[str],
) -> tuple[list[Column], Sequence[Columns], Sequence[Columns]]:
    """Return the columns to shuffle and both sides of each rule, rewritten to use those columns.

    A column is null in the row copies whose rules don't need it. Columns that a cluster key's rules
    always use together, and only on their last side (the right-hand side if there is one, otherwise
    the left), are shuffled as a single digest.
    """
    last_sides = rhs_sets or lhs_sets
    new_lhs = [()] * len(lhs_sets)
    new_last = [()] * len(lhs_sets)
    exprs = {name: col(name) for name in df.columns}
    key_ids_by_col = defaultdict(list)
    for key_id, (cluster_key, rules) in enumerate(rules_by_key.items()):
        passthrough_cols = names(
            [*keep, *(name for rule in rules if rhs_sets for name in lhs_sets[rule])]
        )
        bundles, replacements = defaultdict(list), {}
        for name in without(df.columns, [*passthrough_cols, *cluster_key]):
            bundles[tuple(rule for rule in rules if name in last_sides[rule])].append(
                name
            )
        for used_by, bundle in bundles.items():
            if cluster_key and used_by and len(bundle) >= _MIN_COLUMNS_TO_BUNDLE:
                digest_cols = [f"__bundle{len(exprs)}_{half}" for half in DIGEST_HALVES]
                exprs.update(zip(digest_cols, digest(df, bundle)))
                replacements |= dict.fromkeys(bundle, digest_cols)
        for rule in rules:
            new_lhs[rule] = lhs_sets[rule]
            new_last[rule] = names(
                new for old in last_sides[rule] for new in replacements.get(old, [old])
            )
        for name in names(
            [*passthrough_cols, *(name for rule in rules for name in new_last[rule])]
        ):
            key_ids_by_col[name].append(key_id)
    payload = [
        F.when(F.col(LEADER).isin(*key_ids_by_col[name]), exprs[name]).alias(name)
        for name in key_ids_by_col
    ]
    return (payload, new_lhs, new_last) if rhs_sets else (payload, new_last, ())


def distinct_counts(df: DataFrame, **measures: Sequence[Columns]) -> DataFrame:
    """Count the distinct value combinations of many column sets together.

    Each keyword argument lists one column set per rule and becomes a count column alongside
    ``RULE``. Duplicate column sets are computed only once.
    """
    require_columns(
        df, *[columns for column_sets in measures.values() for columns in column_sets]
    )
    set_ids: dict[Columns, int] = {}
    set_ids_by_measure = {
        name: [
            set_ids.setdefault(intersect_columns(df.columns, columns), len(set_ids))
            for columns in column_sets
        ]
        for name, column_sets in measures.items()
    }
    parts = _stack_combinations(df, list(set_ids))
    distinct_df = union_all(part.rows.distinct().select(RULE) for part in parts)
    return compute_summary(
        df, pivot_set_counts(distinct_df.groupBy(RULE).count(), set_ids_by_measure)
    )


def _stack_combinations(df: DataFrame, column_sets: Sequence[Columns]) -> list[Stacked]:
    """Stack column sets like ``stack_clustered``, for counts that ignore duplicates.

    If the columns a cluster key needs are heavily duplicated, as entity attributes are, they are
    deduplicated before stacking and partially aggregated before the shuffle.
    """
    if len(column_sets) < 2 or df.isStreaming or fits_broadcast(df):
        return stack_clustered(df, column_sets)
    rules_by_key = dict(choose_cluster_keys(df, dict(enumerate(column_sets)), 2))
    parts = []
    columns_by_key = {
        cluster_key: names(name for rule in rules for name in column_sets[rule])
        for cluster_key, rules in rules_by_key.items()
        if cluster_key
    }
    estimates = [
        F.approx_count_distinct(digest(df, used_cols)[0], 0.1)
        for used_cols in columns_by_key.values()
    ]
    n_rows, *cardinalities = df.agg(F.count("*"), *estimates).first()
    for (cluster_key, used_cols), n_distinct in zip(
        columns_by_key.items(), cardinalities
    ):
        if 2 * n_distinct * len(rules_by_key[cluster_key]) < n_rows:
            rules = rules_by_key.pop(cluster_key)
            selected_sets = [
                columns if rule in rules else ()
                for rule, columns in enumerate(column_sets)
            ]
            parts += stack_by_cluster_key(
                project_distinct(df, used_cols), {(): rules}, selected_sets
            )
    return parts + (
        stack_by_cluster_key(df, rules_by_key, column_sets)
        if any(rules_by_key.values())
        else []
    )
