"""Approximate nearest neighbor search by cosine similarity, using shifted Hilbert curves.

Follows Liao, Lopez and Leutenegger (2001). Corpus rows and queries are range-partitioned by Hilbert
key, which gives each a position on each curve. A query is compared with the rows in a window around
each of its positions, and the top candidates are merged and ranked by exact cosine similarity.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unwide.functions.columns import col
from unwide.llm.arrays import Batches, concat_ranges
from unwide.llm.hilbert import ShiftedCurves
from unwide.llm.tables import ScratchSpace, join_lookup_table, materialize
from unwide.runtime import report_frame, shuffle_partition_count

# Maximum number of rows sampled to center and scale the grids.
FIT_ROWS = 2_048

# A task compares at most one curve segment with about SLICE_QUERIES queries at a time.
SEGMENT_ROWS = 2_048
SLICE_QUERIES = 1_024

# Each curve shuffles a copy of the vectors, so curves are searched in passes, and each pass frees
# its shuffle files before the next. A pass covers as many curves as fit in this many vector
# components, with a minimum of two.
COMPONENTS_PER_PASS = 2**24

_CELL_KEY = ["curve", "segment", "slice"]
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double, window long, sampled_recall double"


def nearest_neighbors(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    curves: int = 24,
    axes: int = 16,
    bits: int = 6,
    recall: float = 0.96,
    probe_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top ``k`` rows by cosine similarity, excluding its own id.

    The required window size depends on the data, so up to ``probe_queries`` queries are first run
    by brute force to find the smallest window that reaches the target ``recall``. Every row is
    indexed, and the final results for all queries come from the window search.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id``, ``score`` (double-precision cosine),
    ``window`` (rows searched on either side on each curve) and ``sampled_recall``. Ties are broken
    by smaller id, and a query gets all rows if there are fewer than ``k``. Rows are ignored if
    their id is null, or their vector is null, empty, zero, or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    """
    if min(k, curves, axes, bits, probe_queries) < 1 or not 0 < recall <= 1:
        raise ValueError("sizes are positive, and the recall lies in (0, 1]")
    with ScratchSpace() as scratch:
        rows = scratch.store(_select_valid_vectors(corpus, id_col, vector_col))
        valid_queries = scratch.store(
            _select_valid_vectors(queries, id_col, vector_col)
        )
        n_rows = rows.count()
        if not n_rows or valid_queries.isEmpty():
            return report_frame(corpus.sparkSession, [], _RESULT_SCHEMA)
        points = rows.withColumn("is_row", F.lit(1)).union(
            valid_queries.withColumn("is_row", F.lit(0))
        )
        width = points.agg(F.max(F.size("vector"))).first()[0]
        sample, norms = _to_scaled_matrix(_sample(rows, FIT_ROWS)["vector"], width)
        grids = ShiftedCurves(sample / norms[:, None], curves, axes, bits, seed)
        with ScratchSpace() as sort_scratch:
            positions = scratch.store(
                _compute_curve_positions(points, grids, width, n_rows, sort_scratch)
            )

        ground_truth = scratch.store(
            _brute_force_neighbors(
                rows, _sample(valid_queries, probe_queries), width, k
            )
        )
        window_sizes = _required_window_sizes(ground_truth, positions) or [0]
        window = max(k + 1, window_sizes[math.ceil(recall * len(window_sizes)) - 1])
        metrics = {
            "window": F.lit(window).cast("long"),
            "sampled_recall": F.lit(
                sum(size <= window for size in window_sizes) / len(window_sizes)
            ),
        }
        query_cells, corpus_cells = _assign_cells(positions, n_rows, window, scratch)
        search_inputs = _with_vectors(query_cells, valid_queries), _with_vectors(
            corpus_cells, rows
        )
        candidates = [
            scratch.store(
                _search_windows(
                    *(df.filter(pass_filter) for df in search_inputs), window, width, k
                )
            )
            for pass_filter in _build_pass_filters(curves, n_rows * width)
        ]
        return materialize(
            _rank_top_k(reduce(DataFrame.union, candidates), k).withColumns(metrics)
        )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = col(vector_col)
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        df.filter(
            col(id_col).isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(col(id_col).cast("long").alias("id"))
        .agg(F.max(vector).alias("vector"))
    )


def _sample(points: DataFrame, size: int) -> pa.Table:
    return points.orderBy(F.xxhash64("id")).limit(size).toArrow()


def _compute_curve_positions(
    points: DataFrame,
    grids: ShiftedCurves,
    width: int,
    n_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Count the corpus rows before each point on each curve. Queries sort first on equal keys."""

    def compute_hilbert_keys(batches: Batches) -> Batches:
        for batch in batches:
            vectors, norms = _to_scaled_matrix(batch["vector"], width)
            for curve, keys in enumerate(grids.keys(vectors / norms[:, None])):
                buffers = [None, pa.py_buffer(keys)]
                key = pa.Array.from_buffers(
                    pa.binary(keys.shape[1]), len(keys), buffers
                )
                columns = (
                    np.full(len(keys), curve),
                    key.cast(pa.binary()),
                    batch[2],
                    batch[0],
                )
                yield pa.record_batch(list(columns), names=sort_cols)

    sort_cols = ["curve", "key", "is_row", "id"]
    keyed_points = points.mapInArrow(
        compute_hilbert_keys, "curve long, key binary, is_row int, id long"
    )
    # Spark picks range boundaries by sampling, so materialize the partitions before counting rows.
    partitioned = scratch.store(
        keyed_points.repartitionByRange(
            shuffle_partition_count(points.sparkSession), *sort_cols
        ).withColumn("range", F.spark_partition_id())
    )
    partition_sizes = dict(partitioned.groupBy("range").sum("is_row").collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes))), initial=0
        )
    )
    partition_offset = F.get(F.from_json(F.lit(str(offsets)), "array<long>"), "range")
    local_offset = F.sum("is_row").over(
        Window.partitionBy("range").orderBy(*sort_cols)
    ) - F.col("is_row")
    position = partition_offset + local_offset - F.col("curve") * n_rows
    return partitioned.select("curve", "is_row", "id", position.alias("position"))


def _brute_force_neighbors(
    rows: DataFrame, probes: pa.Table, width: int, k: int
) -> DataFrame:
    def scan(batches: Batches) -> Batches:
        for batch in batches:
            yield from _local_top_k(probes, batch, True, width, k).to_batches()

    return _rank_top_k(rows.mapInArrow(scan, _PAIRS_SCHEMA), k).select(
        "query_id", "vec_id"
    )


def _required_window_sizes(ground_truth: DataFrame, positions: DataFrame) -> list[int]:
    """Return the minimum window size that finds each true neighbor, in ascending order.

    ``ground_truth`` is assumed to be small enough to broadcast and collect.
    """

    def lookup_positions(id_col: str, is_row: int) -> DataFrame:
        side_positions = positions.filter(F.col("is_row") == is_row).withColumnRenamed(
            "id", id_col
        )
        return side_positions.join(F.broadcast(ground_truth), id_col).select(
            *ground_truth.columns, "curve", F.col("position").alias(f"{id_col}_at")
        )

    offset = F.col("vec_id_at") - F.col("query_id_at")
    window_sizes = (
        lookup_positions("query_id", 0)
        .join(lookup_positions("vec_id", 1), [*ground_truth.columns, "curve"])
        .groupBy(*ground_truth.columns)
        .agg(F.min(F.greatest(offset + 1, -offset)).alias("gap"))
    )
    return sorted(row.gap for row in window_sizes.collect())


def _assign_cells(
    positions: DataFrame, n_rows: int, window: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Assign queries and corpus rows to cells, identified by ``_CELL_KEY``.

    A query is assigned to every segment that its windows overlap.
    """
    position = F.col("position")
    segment_key = ["curve", "segment"]
    start = F.greatest(position - window, F.lit(0))
    end = F.least(position + window, F.lit(n_rows))
    overlapping_segments = F.sequence(
        F.floor(start / SEGMENT_ROWS), F.floor((end - 1) / SEGMENT_ROWS)
    )
    query_cells = positions.filter("is_row = 0").withColumn(
        "segment", F.explode(overlapping_segments)
    )
    # Salt hot segments: replicate the segment so that each copy serves a slice of its queries.
    slice_counts = scratch.store(
        query_cells.groupBy(*segment_key).agg(
            F.ceil(F.count("*") / SLICE_QUERIES).alias("slices")
        )
    )
    query_cells = join_lookup_table(
        query_cells, slice_counts, segment_key, "inner", hot_keys=True
    )
    corpus_cells = positions.filter("is_row = 1").withColumn(
        "segment", F.floor(position / SEGMENT_ROWS)
    )
    corpus_cells = join_lookup_table(corpus_cells, slice_counts, segment_key, "inner")
    return (
        query_cells.withColumn("slices", F.array(F.pmod(F.xxhash64("id"), "slices"))),
        corpus_cells.withColumn("slices", F.sequence(F.lit(0), F.col("slices") - 1)),
    )


def _with_vectors(cells: DataFrame, vectors: DataFrame) -> DataFrame:
    joined = cells.join(vectors.hint("shuffle_hash"), "id")
    exploded = joined.withColumn("slice", F.explode("slices"))
    return exploded.select(*_CELL_KEY, "id", "position", "vector")


def _build_pass_filters(curves: int, n_components: int) -> list[Column]:
    """Return a curve filter for each pass. Passes limit disk usage and do not affect results."""
    curves_per_pass = max(2, COMPONENTS_PER_PASS // n_components)
    return [
        F.col("curve").between(start, start + curves_per_pass - 1)
        for start in range(0, curves, curves_per_pass)
    ]


def _search_windows(
    query_cells: DataFrame, corpus_cells: DataFrame, window: int, width: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` in-window rows from each of its cells."""

    def search_cell(cell_queries, cell_rows):
        offsets = (
            cell_rows["position"].to_numpy()
            - cell_queries["position"].to_numpy()[:, None]
        )
        return _local_top_k(
            cell_queries, cell_rows, (-window <= offsets) & (offsets < window), width, k
        )

    def group_by_cell(df: DataFrame):
        return df.toDF(*df.columns).groupBy(*_CELL_KEY)

    return (
        group_by_cell(query_cells)
        .cogroup(group_by_cell(corpus_cells))
        .applyInArrow(search_cell, _PAIRS_SCHEMA)
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _local_top_k(
    queries, rows, candidate_mask: np.ndarray | bool, width: int, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest rows among those selected by ``candidate_mask``."""
    query_ids = queries["id"].to_numpy()
    ids = rows["id"].to_numpy()
    (q, q_norms), (x, x_norms) = _to_scaled_matrix(
        queries["vector"], width
    ), _to_scaled_matrix(rows["vector"], width)
    candidate_mask = candidate_mask & (query_ids[:, None] != ids)
    approx_scores = np.where(
        candidate_mask, q @ x.T / q_norms[:, None] / x_norms, -np.inf
    )
    cutoffs = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
        :, -min(k, len(ids))
    ]
    results = []
    for i, cutoff in enumerate(cutoffs):
        # A matrix product can round equal vectors differently, so rescore candidates individually.
        candidates = np.flatnonzero(
            candidate_mask[i] & (approx_scores[i] >= cutoff - 1e-9)
        )
        scores = (x[candidates] * q[i]).sum(axis=1) / (x_norms[candidates] * q_norms[i])
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        results.append(
            (np.full(len(top_k), query_ids[i]), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(c) for c in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _to_scaled_matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a float64 matrix, scaled by powers of two to avoid overflow, and its row norms."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width))
    flat_indices = concat_ranges(np.arange(len(lengths)) * width, lengths)
    matrix.reshape(-1)[flat_indices] = pc.list_flatten(vectors).to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))
