"""Removal of repeated passages, by content-defined chunks and overlapping runs of lines.

Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unwide.llm.tables import ScratchSpace, join_lookup_table, materialize, select_texts

# Rows that share an id are told apart by a hash of their text.
_DOCUMENT_KEY = ["doc_id", "version"]


def remove_repeated_chunks(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 2,
    min_lines: int = 2,
    keep_first: bool = True,
) -> DataFrame:
    """Remove the runs of ``min_lines`` or more lines that occur more than once anywhere.

    A rolling hash covers the hashes of the last ``window`` lines. A chunk ends where that hash is
    lower than at the ``min_lines - 1`` lines on either side. Chunks have at least ``min_lines``
    lines, and on average about twice that. The cuts near a passage's ends depend on the lines
    around it, so beside the chunks, every ``min_lines`` consecutive lines are compared as a run.
    Hashes only nominate runs; equal bytes remove them. With ``keep_first``, a run goes only where
    it also starts at a smaller id or line number. Runs overlap, so a line goes if any run that
    holds it does, and the first occurrence of every line stays.

    Returns a row for each input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_chunks``,
    ``removed_lines`` and ``removed_chunks``, which are those that lost all their lines. Lines end
    at line feeds. Null and empty texts have no lines, and texts of any length are read whole. Texts
    of fewer than ``min_lines`` lines stay, and a run of white space alone is no repeat. Rows equal
    in id and text are one document and get the same answer. Rows with a null id are left out.
    """
    if window < 1 or min_lines < 2:
        raise ValueError("the window takes at least one line, and a chunk at least two")
    text = F.col("text")
    lines = F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(text, "\n")
    )
    chunked = (
        select_texts(docs, id_col, text_col)
        .select("doc_id", F.xxhash64(text).alias("version"), lines.alias("lines"))
        .withColumn("chunks", _split_into_chunks(F.col("lines"), window, min_lines - 1))
    )
    removals = _find_lines_to_remove(chunked, min_lines, keep_first)

    numbers = F.transform("lines", lambda _, number: number)
    cleaned = join_lookup_table(chunked, removals, _DOCUMENT_KEY, "left").withColumn(
        "kept", F.array_except(numbers, F.coalesce("removed", F.array()))
    )

    def of_kept(per_line: Column) -> Column:
        return _evaluate_once(
            per_line,
            lambda each: F.transform("kept", lambda number: F.get(each, number)),
        )

    owners = F.flatten(
        F.transform("chunks", lambda chunk, i: F.array_repeat(i, chunk["length"]))
    )
    n_lines = F.size("lines").cast("long")
    n_chunks = F.size("chunks").cast("long")
    return cleaned.select(
        "doc_id",
        F.array_join(of_kept(F.col("lines")), "\n").alias("text"),
        n_lines.alias("n_lines"),
        n_chunks.alias("n_chunks"),
        (n_lines - F.size("kept")).alias("removed_lines"),
        (n_chunks - F.size(F.array_distinct(of_kept(owners)))).alias("removed_chunks"),
    )


def _find_lines_to_remove(
    chunked: DataFrame, min_lines: int, keep_first: bool
) -> DataFrame:
    """For each document that loses lines, their numbers."""
    compared = _candidate_spans(F.col("lines"), F.col("chunks"), min_lines)
    runs = (
        chunked.select(*_DOCUMENT_KEY, F.inline_outer(compared))
        .filter(F.col("body").rlike(r"\S"))
        .withColumn("hash", _chunk_hash(F.col("body")))
    )
    place = F.struct("doc_id", "start", "length", "version")
    line = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    with ScratchSpace() as scratch:
        repeated = scratch.store(
            runs.groupBy("hash").count().filter("count > 1").select("hash")
        )
        suspects = scratch.store(
            join_lookup_table(runs, repeated, "hash", "inner", hot_keys=True)
        )
        staying = (
            suspects.groupBy("hash", "body")
            .agg(F.min(place).alias("first"), F.max(place).alias("last"))
            .filter(F.lit(keep_first) | (F.col("first") == F.col("last")))
            .select("first.*")
        )
        # Subtracting the places that stay needs no join on the run, which may be a hot key.
        going = suspects.select(*staying.columns).join(
            staying, staying.columns, "left_anti"
        )
        lost = going.select(*_DOCUMENT_KEY, line.alias("line"))
        return materialize(
            lost.groupBy(*_DOCUMENT_KEY).agg(F.collect_set("line").alias("removed"))
        )


def _chunk_hash(body: Column) -> Column:
    return F.xxhash64(body)


def _candidate_spans(lines: Column, chunks: Column, min_lines: int) -> Column:
    """All runs of ``min_lines`` lines and the longer chunks: ``start``, ``length`` and ``body``."""

    def shortest(start: Column) -> Column:
        body = F.concat_ws("\n", *[F.get(lines, start + i) for i in range(min_lines)])
        return _span(start, F.lit(min_lines)).withField("body", body)

    def whole(chunk: Column) -> Column:
        body = F.array_join(F.slice(lines, chunk["start"] + 1, chunk["length"]), "\n")
        return chunk.withField("body", body)

    numbers = F.transform(lines, lambda _, number: number)
    starts = F.filter(numbers, lambda start: start + min_lines <= F.size(lines))
    longer = F.filter(chunks, lambda chunk: chunk["length"] > min_lines)
    return F.concat(F.transform(starts, shortest), F.transform(longer, whole))


def _span(start: Column, length: Column) -> Column:
    return F.struct(start.alias("start"), length.alias("length"))


def _split_into_chunks(lines: Column, window: int, radius: int) -> Column:
    """The chunks of an array of lines, each with its ``start`` and its ``length`` in lines."""

    def between(ends: Column) -> Column:
        def chunk(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return _span(start, end - start)

        return F.transform(ends, chunk)

    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    rolling = _evaluate_once(hashes, lambda each: _rolling_hash(each, window))
    return _evaluate_once(
        _evaluate_once(rolling, lambda each: _chunk_ends(each, radius)), between
    )


def _rolling_hash(hashes: Column, window: int) -> Column:
    """A cyclic polynomial hash: each of the last lines' hashes, rotated by its age."""

    def aged(i: Column, age: int) -> Column:
        value = F.coalesce(F.get(hashes, i - age), F.lit(0))
        return F.shiftleft(value, age % 64).bitwiseOR(
            F.shiftrightunsigned(value, -age % 64)
        )

    def at(_: Column, i: Column) -> Column:
        return reduce(
            lambda a, b: a.bitwiseXOR(b), (aged(i, age) for age in range(window))
        )

    return F.transform(hashes, at)


def _chunk_ends(rolling: Column, radius: int) -> Column:
    """After how many lines each chunk ends: at local minima, and at the last line."""
    last = F.size(rolling) - 1

    def end(value: Column, i: Column) -> Column:
        lowest = (i >= radius) & (i < last - radius)
        for step in range(1, radius + 1):
            lowest &= (value < F.get(rolling, i - step)) & (
                value <= F.get(rolling, i + step)
            )
        return F.when(lowest | (i == last), i + 1)

    return F.array_compact(F.transform(rolling, end))


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. Used inside a lambda, it would be evaluated for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _line_count(chunks: str) -> Column:
    return F.aggregate(
        f"{chunks}.lines", F.lit(0).cast("long"), lambda sum_, n: sum_ + n
    )
