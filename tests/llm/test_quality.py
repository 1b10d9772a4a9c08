"""Test the language model against a reference implementation and the classifier on held-out texts."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from tests.llm.conftest import collect_by_id, prose
from unwide.llm import kneser_ney
from unwide.llm.kneser_ney import KneserNeyModel
from unwide.llm.quality import TOKEN_NOISE, QualityClassifier


class ReferenceKneserNeyModel:
    """Recursive, in-memory implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[length] = (0, *kneser_ney.FALLBACK_DISCOUNTS)
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[length] = (0, *estimates)
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        words = [
            (word, i) for word, run in groupby(text.split()) for i, _ in enumerate(run)
        ]
        padded = ["start"] * (self.order - 1) + words + ["end"] if words else []
        return list(zip(*(padded[i:] for i in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + kneser_ney.UNKNOWN_VOCAB_SIZE)
        follower_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not follower_counts:
            return self.probability(ngram[1:])
        count = follower_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in follower_counts.values())
        discounted = count - discounts[min(count, 3)]
        return (discounted + backoff_mass * self.probability(ngram[1:])) / sum(
            follower_counts.values()
        )

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


TRAINING_TEXTS = [prose(seed, seed % 60, vocabulary=400) for seed in range(80)]
EVALUATION_TEXTS = [
    *TRAINING_TEXTS[1:9],
    *(prose(seed, 1 + seed % 50, 600) for seed in range(100, 130)),
    "x x x",
]


def assert_perplexities_match_reference(corpus, order):
    result = KneserNeyModel.train(corpus(TRAINING_TEXTS), order).perplexities(
        corpus(EVALUATION_TEXTS)
    )
    reference = ReferenceKneserNeyModel(TRAINING_TEXTS, order)
    expected = {
        i: reference.perplexity(text) for i, text in enumerate(EVALUATION_TEXTS)
    }
    assert collect_by_id(result, "perplexity") == pytest.approx(expected, rel=1e-3)


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(TRAINING_TEXTS, 3)
    context = (("w1", 0), ("w2", 0))
    known_mass = sum(
        model.probability((*context, word)) for word in model.followers[()]
    )
    unknown_mass = kneser_ney.UNKNOWN_VOCAB_SIZE * model.probability(
        (*context, "unseen")
    )
    assert known_mass + unknown_mass == pytest.approx(1)


@pytest.mark.parametrize(("order", "common"), [(1, 10**6), (3, 200)])
def test_perplexities_match_reference(corpus, monkeypatch, order, common):
    monkeypatch.setattr(kneser_ney, "MAX_COMMON_NGRAMS", common)
    assert_perplexities_match_reference(corpus, order)


def test_perplexities_match_reference_without_broadcast(
    corpus, monkeypatch, shuffled_joins
):
    monkeypatch.setattr(kneser_ney, "MAX_COMMON_NGRAMS", 0)
    assert_perplexities_match_reference(corpus, 2)


def good(seed):
    """Return a clean synthetic document in one of two languages with very different vocabulary sizes."""
    lang = "en" if seed % 2 else "de"
    text = prose(seed, 150, 30 if lang == "en" else 3_000)
    return seed, text.replace("w", lang), lang


@pytest.fixture(scope="module")
def classifier(table):
    rows = [*map(good, range(300)), (None, "no id", "en"), (301, None, "en")]
    return QualityClassifier.train(table("doc_id long, text string, lang string", rows))


def test_keeps_held_out_text_and_rejects_corrupted_text(classifier, table):
    # Deliberately corrupt clean text by uppercasing, appending symbols, or repeating words.
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda word: word + rng.choice("#$%"),
        lambda word: f"{word} " * 20,
    ]
    clean = [good(seed) for seed in range(1_000, 1_100)]
    corrupted = [
        (-seed, " ".join(map(corruptions[seed % 3], text.split())), lang)
        for seed, text, lang in clean
    ]
    predictions = classifier.classify(
        table("doc_id long, text string, lang string", clean + corrupted)
    )
    assert all(
        is_kept == (doc_id > 0)
        for doc_id, is_kept in collect_by_id(predictions, "kept").items()
    )
    thresholds = dict(classifier.thresholds.collect())
    assert thresholds["de"] > 5 * thresholds["en"]


def test_handles_edge_case_rows(classifier, odd_docs, no_docs, table):
    actual = collect_by_id(
        classifier.classify(odd_docs), "n_words", "threshold", "kept", "perplexity"
    )
    assert len(actual) == 7
    assert [actual[i][2:] for i in (3, 4, 5)] == [(False, None)] * 3
    assert (actual[1][0], actual[2**63 - 1][0]) == (6, 40_000)
    assert actual[2][1] == pytest.approx(
        classifier.pooled_threshold * math.exp(TOKEN_NOISE / 2)
    )
    assert not actual[2][2]
    assert classifier.classify(no_docs).collect() == []
    unknown_lang_df = table(
        "doc_id long, text string, lang string", [(1, "unheard of", "xx")]
    )
    threshold = pytest.approx(
        classifier.pooled_threshold * math.exp(TOKEN_NOISE / math.sqrt(3))
    )
    assert collect_by_id(classifier.classify(unknown_lang_df), "threshold", "kept") == {
        1: (threshold, False)
    }


def test_unseen_language_uses_pooled_threshold(classifier, table):
    # The low-quality rows are synthetic, built by deliberately corrupting clean text.
    _, text, _ = good(1_001)
    rows = [
        (1, text, "en-GB"),
        (2, text.upper(), "en-GB"),
        (3, text.replace(" ", "# "), "xx"),
    ]
    predictions = classifier.classify(
        table("doc_id long, text string, lang string", rows)
    )
    assert collect_by_id(predictions, "kept") == {1: True, 2: False, 3: False}


def test_empty_training_set_rejects_only_documents_without_words(odd_docs, no_docs):
    predictions = QualityClassifier.train(no_docs).classify(odd_docs)
    assert {
        i for i, is_kept in collect_by_id(predictions, "kept").items() if not is_kept
    } == {3, 4, 5}
