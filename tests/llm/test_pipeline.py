"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_packing import reference_token_ids
from unwide.llm import jobs
from unwide.runtime import run_concurrently

LOWEST, HIGHEST = -(2**63), 2**63 - 1


@pytest.fixture
def with_near_copies(spark, small_tables, tmp_path):
    """Write the small tables plus near-duplicates made by appending a word to the longest texts."""
    docs = jobs.load(spark, small_tables, "documents")
    overrides = {"doc_id": -1 - docs.doc_id, "text": F.concat("text", F.lit(" the"))}
    near_duplicates = docs.orderBy(F.desc("n_chars")).limit(5).withColumns(overrides)
    docs.union(near_duplicates).write.parquet(f"{tmp_path}/documents.parquet")
    jobs.load(spark, small_tables, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(
    spark, with_near_copies, monkeypatch
):
    inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            inputs[name] = docs.collect()
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    chunks = corpus_pipeline.run(spark, with_near_copies).collect()
    raw, filtered, exact_deduped, near_deduped, mixed = inputs.values()
    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    assert sorted(row.text.lower() for row in exact_deduped) == sorted(
        {r.text.lower() for r in filtered}
    )
    assert max(Counter(mixed).values()) in (2, 3)
    first_chunks = Counter((c.doc_id, c.doc_tokens) for c in chunks if c.start == 0)
    assert first_chunks == Counter(
        (row.doc_id, len(reference_token_ids(row.text)) + 1) for row in mixed
    )


@pytest.mark.parametrize(
    "name, staying",
    [
        ("exact_dedup", [LOWEST, 2, 4, 5, HIGHEST]),
        ("near_dedup", [LOWEST, 1, 3, HIGHEST]),
        ("mixing", [LOWEST] * 3 + [1] * 6 + [2] * 3 + [HIGHEST]),
        ("packing", [LOWEST, 1, 1, 2, 3, 4, 5, HIGHEST]),
    ],
)
def test_edge_case_rows(spark, small_tables, odd_docs, no_docs, name, staying):
    stage = dict(corpus_pipeline.STAGES)[name]
    result, empty_result = run_concurrently(
        spark,
        lambda: stage(spark, odd_docs, small_tables),
        lambda: stage(spark, no_docs, small_tables).collect(),
    )
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.columns == odd_docs.columns
    assert (sorted(row.doc_id for row in result.collect()), empty_result) == (
        staying,
        [],
    )
