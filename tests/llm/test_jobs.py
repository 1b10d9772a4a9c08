"""Validate the corpus jobs on the small tables against SQL, brute-force results or labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest

from tests.brute_force import row_multiset
from tests.executed_plans import event_log, plan_nodes
from tests.llm import test_line_dedup
from tests.llm.conftest import collect_by_id
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_suffix_dedup import reference_substring_dedup
from unwide.llm import jobs


@pytest.fixture(scope="module")
def given(small_tables):
    return lambda name: pd.read_parquet(f"{small_tables}/{name}.parquet")


@pytest.fixture(scope="module")
def texts(given):
    return given("documents").set_index("doc_id").text.sort_index().to_dict()


def test_exact_duplicates_match_reference_sql(spark, small_tables):
    conn = duckdb.connect()
    conn.read_parquet(f"{small_tables}/documents.parquet").create("documents")
    expected = conn.sql(jobs.EXACT_DUPLICATES_SQL).fetchall()
    assert row_multiset(
        jobs.find_exact_duplicates(spark, small_tables)
    ) == row_multiset(expected)


def test_line_dedup_and_mixing_are_correct_without_python_udfs(
    spark, small_tables, texts, tmp_path
):
    with event_log(spark, tmp_path):
        cleaned = collect_by_id(jobs.remove_repeated_lines(spark, small_tables), "text")
        mix = jobs.mix_corpus(spark, small_tables).toPandas()
    nodes = " ".join(node for _, node in plan_nodes(tmp_path))
    assert "Scan parquet" in nodes
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", nodes)
    expected = test_line_dedup.reference_line_dedup(list(texts.values()))
    assert cleaned == dict(zip(texts, expected.values())) != texts
    for _, source in mix.groupby("source"):
        assert abs(source.taken.sum() - source.target.max()) <= source["size"].max() / 2


def test_packing_manifest_has_checksum_for_every_chunk(spark, small_tables, texts):
    chunks = jobs.pack_corpus(spark, small_tables).collect()
    ids = {
        doc_id: np.array([*reference_token_ids(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start :][: chunk.length]
        )


def test_nearest_embeddings_meet_recall_target(spark, small_tables, given):
    embeddings = given("embeddings").set_index("vec_id").embedding
    unit_vectors = np.stack(embeddings.values).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    cosines = pd.DataFrame(
        unit_vectors @ unit_vectors.T, embeddings.index, embeddings.index
    )
    queries = [i for i in embeddings.index if i % jobs.QUERY_STEP == 0]
    expected = {(q, v) for q in queries for v in cosines[q].drop(q).nlargest(5).index}
    actual = jobs.find_nearest_embeddings(spark, small_tables).collect()
    assert Counter(row.query_id for row in actual) == dict.fromkeys(queries, 5)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )


def test_simhash_fingerprints_match_reference(spark, small_tables, texts):
    expected = {
        doc_id: f"{reference_fingerprint(text):016x}" for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(jobs.find_near_duplicates(spark, small_tables), "fingerprint")
        == expected
    )


def test_quality_predictions_agree_with_labels(spark, small_tables, given):
    predictions = collect_by_id(jobs.classify_quality(spark, small_tables), "kept")
    labels = given("labels")
    keep_rates = labels.doc_id.map(predictions).groupby(labels.quality).mean()
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.2


def test_extracts_full_articles_without_boilerplate(spark, small_tables, given):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(text).split() for text in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    expected = given("pages").set_index("page_id").html.map(extract_article).to_dict()
    assert collect_by_id(jobs.extract_articles(spark, small_tables), "text") == expected


def test_substring_dedup_matches_reference(spark, small_tables, texts):
    result = jobs.remove_repeated_passages(spark, small_tables)
    assert collect_by_id(result, "kept_sha256", "n_spans") == {
        doc_id: (hashlib.sha256(deduped_bytes).hexdigest(), n_spans)
        for doc_id, (deduped_bytes, n_spans) in reference_substring_dedup(
            texts, 100
        ).items()
    }
