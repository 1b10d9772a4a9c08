"""Small synthetic corpora and fixtures for the corpus operator tests."""

import random

import pytest

from tests.conftest import settings
from unwide.llm import tables
from unwide.operators import skew

# The extra columns deliberately collide with column names that the operators use.
EDGE_CASE_SCHEMA = (
    "doc_id long, text string, lang string, source string, "
    "kept string, size string, digest string, count string, `a.b` string"
)
LONG_TEXT = " ".join(f"w{i}" + "\n" * (i % 9 == 0) for i in range(40_000))
EDGE_CASE_ROWS = [
    (1, "The same text", "en", "a"),
    (1, "The same text", "en", "a"),
    (2, "THE SAME TEXT", None, "a"),
    (3, None, "en", None),
    (4, "", "en", "b"),
    (5, " \t\n ", None, None),
    (None, "The same text", "en", "a"),
    (-(2**63), "Ünïcödé \U0001f600 \x00 text", "de", "é"),
    (2**63 - 1, LONG_TEXT, "en", "b"),
]


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield


@pytest.fixture
def shuffled_joins(spark, monkeypatch):
    """Force shuffle joins by disabling broadcasts, and lower the hot-key threshold."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""
    return lambda texts: table("doc_id long, text string", list(enumerate(texts)))


@pytest.fixture(scope="session")
def odd_docs(table):
    """Documents with nulls, blank and long texts, a duplicate row, and colliding column names."""
    return table(EDGE_CASE_SCHEMA, [(*row, *["clash"] * 5) for row in EDGE_CASE_ROWS])


@pytest.fixture(scope="session")
def no_docs(table):
    return table(EDGE_CASE_SCHEMA, [])


def prose(seed, n_words, vocabulary=2_000):
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def collect_by_id(df, *columns):
    """Collect the given columns into a dict keyed by the DataFrame's first column."""
    values = {row[0]: tuple(row[name] for name in columns) for row in df.collect()}
    return (
        {key: value[0] for key, value in values.items()}
        if len(columns) == 1
        else values
    )
