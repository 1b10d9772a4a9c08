"""Mixing of sources to target weights by thresholds on a hash. Built-in functions only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unwide.functions.columns import col
from unwide.llm.tables import ScratchSpace, materialize, select_texts, total
from unwide.operators.skew import lookup_join
from unwide.operators.surrogates import add_surrogate_key
from unwide.runtime import report_frame, ensure_parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each histogram resolves this many more bits of a threshold.
HASH_BITS = 60
BUCKET_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Decide how often to take each document, so that the sources' words follow ``weights``.

    ``weights`` maps sources to weights, and unnamed sources get none. A sequence is instead dealt
    to the sources in code point order, null last, and repeated as needed. Each of ``budgets`` is a
    share of all words, divided by weight. No source gives more than ``max_epochs`` times its words;
    what it can't give is divided among the others.

    A source is taken whole as often as fits its target, and once more the documents whose hash is
    under a threshold. That misses the target by at most half a document. The hashes are the same
    for all budgets, so a smaller mix lies inside a larger one, and reruns agree. No document is
    sorted or cut.

    Returns a row for each input row and budget: ``doc_id``, ``size`` in words, ``source_size``,
    ``target``, ``taken`` (``size`` times ``copies``), ``copies``, ``source`` and ``budget``. Null
    is a source like any other. Null and empty texts have size 0, and a source without words gives
    nothing. Repeated rows each count, and are taken or left together. Rows with a null id are left
    out.
    """
    numbers = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not numbers or not budgets or min(*numbers, *budgets, max_epochs) < 0:
        raise ValueError(
            "give at least one weight and one budget, and nothing negative"
        )
    texts = select_texts(
        docs, id_col, text_col, col(source_col).cast("string").alias("source")
    )
    sized = materialize(
        ensure_parallelism(texts).select(
            "doc_id",
            "source",
            F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size"),
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), "doc_id"), 64 - HASH_BITS
            ).alias("hash"),
        )
    )
    with ScratchSpace() as scratch:
        sizes = scratch.store(
            sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = scratch.store(_assign_weights(sizes, weights))
        quotas = scratch.store(
            _compute_quotas(sources, sorted(set(budgets)), max_epochs)
        )
        plan = materialize(
            _group_quotas_by_source(_refine_thresholds(sized, quotas, scratch))
        )

    copies = F.col("epochs") + (F.col("hash") < F.col("threshold")).cast("long")
    return _with_quotas(sized, plan).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "budget",
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        named = report_frame(sources.sparkSession, rows, "source string, weight double")
        return lookup_join(sources, named, "source").fillna(0.0, "weight")
    ranked = add_surrogate_key(sources, "source", "place")
    cycle = F.lit([float(weight) for weight in weights])
    turn = ((F.col("place") - 1) % len(weights)).cast("int")
    return ranked.select("source", "source_size", F.get(cycle, turn).alias("weight"))


def _compute_quotas(
    sources: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Per source and budget: the target, as whole epochs and the words still ``wanted``."""
    size = F.col("source_size")
    words = total(sources, size)
    most = (size * max_epochs).cast("double")

    def quota(budget: float) -> Column:
        share = _capped_allocation(sources, most, budget * words)
        return F.struct(
            F.lit(float(budget)).alias("budget"), F.least(most, share).alias("target")
        )

    epochs = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
    return (
        sources.select("source", size, F.inline(F.array(*map(quota, budgets))))
        .withColumn("epochs", epochs)
        .withColumn("wanted", F.col("target") - epochs * size)
        .withColumn("threshold", F.lit(0).cast("long"))
    )


def _capped_allocation(sources: DataFrame, most: Column, words: float) -> Column:
    """A source's share of ``words``, once those that can give at ``most`` less have given that."""
    weight = F.col("weight")
    share, full_sources = F.lit(0.0), -1
    while True:
        full = share > most
        count, given, open_weight = sources.agg(
            F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, weight))
        ).first()
        if count <= full_sources or not open_weight:
            return share
        share = (words - (given or 0.0)) * weight / open_weight
        full_sources = count


def _refine_thresholds(
    sized: DataFrame, quotas: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Raise each quota's threshold to the start of its boundary bucket, in ever finer buckets."""
    settled = quotas.filter("wanted <= 0")
    pending = quotas.filter("wanted > 0")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        if pending.isEmpty():
            break
        asked = scratch.store(_group_quotas_by_source(pending))
        boundary = scratch.store(_find_boundary_buckets(sized, asked, shift))
        alone = F.col("lowest") == F.col("highest")
        nearer_with = (2 * F.col("wanted") >= F.col("words")).cast("long")
        decided = boundary.filter(alone).withColumn(
            "threshold", F.col("lowest") + nearer_with
        )
        settled = settled.union(decided.select(*quotas.columns))
        pending = boundary.filter(~alone).select(*quotas.columns)
    return settled


def _find_boundary_buckets(
    sized: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Split each quota's boundary bucket, and return the part in which its words run out."""
    coarse = shift + BUCKET_BITS
    inside = F.shiftright("hash", coarse) == F.shiftright("threshold", coarse)
    bucket = F.shiftleft(F.shiftright("hash", shift), shift).alias("threshold")
    histogram = (
        _with_quotas(sized.filter("size > 0"), pending)
        .filter(inside)
        .groupBy(
            "source", "budget", "source_size", "target", "epochs", "wanted", bucket
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
        )
    )
    running = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("threshold")
    )
    left = F.col("wanted") - (running - F.col("words"))
    return histogram.withColumn("wanted", left).filter("wanted > 0 AND wanted <= words")


def _group_quotas_by_source(quotas: DataFrame) -> DataFrame:
    """One row per source, holding its quota for each budget."""
    fields = F.struct(*(name for name in quotas.columns if name != "source"))
    return quotas.groupBy("source").agg(F.collect_list(fields).alias("quotas"))


def _with_quotas(sized: DataFrame, per_source: DataFrame) -> DataFrame:
    return lookup_join(sized, per_source, "source", "inner").select(
        *sized.columns, F.inline("quotas")
    )
