"""Test that tasks retried after executor loss produce the same rows. All texts are synthetic."""

import random

from tests.llm.conftest import prose
from tests.test_recovery import is_deterministic_on_retry
from unwide.llm.chat import format_conversations
from unwide.llm.packing import pack_documents
from unwide.llm.simhash import find_near_duplicate_edges
from unwide.llm.tables import ScratchSpace


def test_near_duplicate_edges_are_deterministic_on_retry(spark, table, as_if_large):
    fingerprints = table("bits long", zip(random.Random(0).sample(range(2**16), 400)))
    with ScratchSpace() as scratch:
        assert is_deterministic_on_retry(
            spark,
            find_near_duplicate_edges(fingerprints.repartition(3, "bits"), 3, scratch),
        )


def test_document_packing_is_deterministic_on_retry(spark, corpus, as_if_large):
    docs = corpus([prose(seed % 40, 5 + seed % 7) for seed in range(120)])
    assert is_deterministic_on_retry(
        spark, pack_documents(docs.repartition(3, "text"), capacity=32).drop("ids")
    )


def test_tied_turn_order_is_deterministic_on_retry(spark, table, as_if_large):
    rows = [(seed % 5, seed % 4, "user", prose(seed, 3)) for seed in range(100)]
    turns = table(
        "conv_id long, turn long, role string, text string", rows
    ).repartition(3, "text")
    assert is_deterministic_on_retry(
        spark, format_conversations(turns, segment_turns=2).select("conv_id", "text")
    )
