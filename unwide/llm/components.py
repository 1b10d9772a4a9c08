"""Connected components of a graph whose vertices are 64-bit integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.llm.arrays import Batches, coalesce_batches
from unwide.llm.tables import ScratchSpace, join_lookup_table

# Number of edges a task reduces at a time. Each edge uses about 100 bytes of memory.
EDGES_PER_BATCH = 500_000

EDGES_SCHEMA = "a long, b long"


def component_labels(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-isolated ``vertex`` to a ``label``, the smallest vertex in its component.

    In each iteration, tasks reduce their partitions of the edges (``a``, ``b``) to star graphs,
    each vertex takes its smallest star center as its parent, and the resulting trees are contracted
    to their roots. Two iterations at least halve the non-isolated vertices of any graph (Liu and
    Tarjan, 2019). Edges are partitioned by both endpoints, so no task has to hold an entire
    component or all edges of a high-degree vertex.
    """
    roots_by_iteration = []
    stars = scratch.store(_reduce_to_stars(edges))
    while (
        not (parents := scratch.store(_assign_parents(stars)))
        .filter("unsettled")
        .isEmpty()
    ):
        roots_by_iteration.append(roots := _resolve_roots(parents, scratch))
        partly_relabeled = scratch.store(relabel(stars, "a", roots))
        contracted = scratch.store(
            _reduce_to_stars(relabel(partly_relabeled, "b", roots))
        )
        scratch.release(stars, partly_relabeled)
        stars = contracted
    labels = parents.drop("unsettled")
    for roots in reversed(roots_by_iteration):
        labels = scratch.store(relabel(roots, "label", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its label, if it has one."""
    labels = labels.select(
        F.col("vertex").alias(column), F.col("label").alias("new_label")
    )
    joined_df = join_lookup_table(df, labels, column, "left", hot_keys=True)
    return joined_df.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )


def build_star_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set that connects each vertex to the smallest one in its component."""
    vertices, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoints[: len(a)], endpoints[len(a) :]
    root = np.arange(len(vertices))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    is_leaf = root != np.arange(len(vertices))
    return pa.record_batch({"a": vertices[is_leaf], "b": vertices[root[is_leaf]]})


def _reduce_to_stars(edges: DataFrame) -> DataFrame:
    """Reduce each batch of edges to star graphs.

    The result depends on row order within each task, so materialize it before any shuffle.
    """

    def reduce_partition(batches: Batches) -> Batches:
        for table in coalesce_batches(batches, EDGES_PER_BATCH):
            yield build_star_edges(table["a"].to_numpy(), table["b"].to_numpy())

    return edges.filter("a != b").distinct().mapInArrow(reduce_partition, EDGES_SCHEMA)


def _assign_parents(stars: DataFrame) -> DataFrame:
    """Map each ``vertex`` to its smallest center, marking it ``unsettled`` if in multiple stars."""
    return (
        stars.select(F.explode(F.array("a", "b")).alias("vertex"), "b")
        .groupBy("vertex")
        .agg(F.min("b").alias("label"), (F.min("b") < F.max("b")).alias("unsettled"))
    )


def _resolve_roots(parents: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each vertex with its root by pointer jumping, which halves the tree depth per step."""
    while True:
        current_labels = parents.selectExpr("vertex", "label", "label AS parent")
        grandparents = scratch.store(relabel(current_labels, "label", parents))
        scratch.release(parents)
        if (parents := grandparents).filter("label != parent").isEmpty():
            return parents.drop("parent")
