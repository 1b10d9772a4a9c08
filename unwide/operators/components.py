"""Connected components of values that are linked, directly or transitively, by a shared attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import col
from unwide.operators.skew import lookup_join
from unwide.runtime import stage_to_disk


def label_connected_components(
    pairs: DataFrame, member: str, through: str, group: str
) -> DataFrame:
    """Add a ``group`` column to ``pairs`` that identifies each member's connected component.

    Two non-null ``member`` values are connected if they occur with the same non-null ``through``
    value, or are both connected to a third. ``pairs`` is read several times, so it should be
    materialized.

    Members that share a value are linked to a single hub member rather than pairwise, which keeps
    the edge count linear in the input size.
    """
    memberships = pairs.select(
        col(member).alias("a"), col(through).alias("via")
    ).dropna()
    hubs = (
        memberships.groupBy("via")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter(F.col("b") != F.col("last"))
    )
    edges = lookup_join(memberships, hubs, "via", "inner").select("a", "b")
    labeled_df = pairs.withColumn(group, col(member))
    labels = _component_labels(edges)
    return labeled_df if labels is None else _relabel(labeled_df, group, labels)


def _component_labels(edges: DataFrame) -> DataFrame | None:
    """Map each vertex to its component's representative, or return None if there are no edges.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    vertex into the neighbor with the lowest hash, which shrinks the graph by a constant factor
    regardless of its shape, so even a chain takes only a logarithmic number of iterations.
    """
    mappings = []
    while not (edges := stage_to_disk(_simplify_edges(edges))).isEmpty():
        representatives = stage_to_disk(
            _choose_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        edges = _relabel(
            _relabel(edges, "a", representatives), "b", representatives, keys_from=edges
        )
    labels = None
    for representatives in reversed(mappings):
        labels = (
            representatives
            if labels is None
            else stage_to_disk(_relabel(representatives, "leader", labels))
        )
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_vertex(endpoint: str):
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("vertex"),
        )

    min_endpoint = F.least(rank_vertex("a"), rank_vertex("b")).alias("lower_end")
    return (
        edges.select(F.explode(F.array("a", "b")).alias("vertex"), min_endpoint)
        .groupBy("vertex")
        .agg(F.min("lower_end")["vertex"].alias("leader"))
    )


def _relabel(
    df: DataFrame,
    column: str,
    representatives: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Replace each value of ``column`` with its representative, if it has one."""
    joined_df = lookup_join(
        df, representatives.toDF(column, "__leader"), column, keys_from=keys_from
    )
    return joined_df.withColumn(column, F.coalesce("__leader", col(column))).drop(
        "__leader"
    )
