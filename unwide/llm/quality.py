"""A quality classifier that rejects texts with high perplexity under a model of trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unwide.functions.columns import col
from unwide.llm.kneser_ney import KneserNeyModel
from unwide.llm.tables import ScratchSpace, materialize, select_texts
from unwide.operators.skew import lookup_join

# Quantiles are approximated from log-perplexity histograms with this many bins per nat.
BINS_PER_NAT = 100

# Languages with fewer held-out documents use the pooled threshold as a lower bound.
MIN_HELD_OUT = 30

# One rare word can inflate a short text's perplexity, so a text of n tokens may exceed its threshold
# by TOKEN_NOISE / sqrt(n) nats, slightly more than the standard error of its mean.
TOKEN_NOISE = 8.0


@dataclass(frozen=True)
class QualityClassifier:
    """A language model with a maximum perplexity threshold for each ``lang``."""

    model: KneserNeyModel
    thresholds: DataFrame
    pooled_threshold: float | None

    @classmethod
    def train(
        cls,
        trusted: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        lang_col: str = "lang",
        order: int = 2,
        quantile: float = 0.99,
        tolerance: float = 2.0,
    ) -> QualityClassifier:
        """Fit the classifier on all ``trusted`` documents, without downsampling.

        Perplexity is biased low on training data, so half of the texts train the model and the
        other half are held out to calibrate thresholds. Splitting by text hash keeps duplicates in
        the same half. A language's threshold is ``tolerance`` times the ``quantile`` of its
        held-out perplexities.
        """
        if not 0 < quantile <= 1 or tolerance <= 0:
            raise ValueError(
                "the quantile lies in (0, 1], and the tolerance is positive"
            )
        texts = _with_language(trusted, id_col, text_col, lang_col)
        is_held_out = F.pmod(F.xxhash64("text"), F.lit(2)) == 1
        model = KneserNeyModel.train(texts.filter(~is_held_out), order)
        scores = _score_texts(model, texts.filter(is_held_out)).filter(
            F.col("perplexity").isNotNull()
        )
        perplexity_bin = F.ceil(F.log("perplexity") * BINS_PER_NAT).alias("bin")
        with ScratchSpace() as scratch:
            histograms = scratch.store(scores.groupBy("lang", perplexity_bin).count())
            pooled_histogram = histograms.withColumn("lang", F.lit(""))
            pooled_threshold = (
                _compute_thresholds(pooled_histogram, quantile, tolerance)
                .agg(F.max("threshold"))
                .first()[0]
            )
            lower_bound = F.when(
                F.col("documents") < MIN_HELD_OUT,
                F.lit(pooled_threshold).cast("double"),
            )
            lang_thresholds = _compute_thresholds(histograms, quantile, tolerance)
            thresholds = lang_thresholds.select(
                "lang", F.greatest("threshold", lower_bound).alias("threshold")
            )
            return cls(model, materialize(thresholds), pooled_threshold)

    def classify(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> DataFrame:
        """Score each document and flag whether its perplexity is at or below the threshold.

        Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``kept`` per id.

        Thresholds are per language and relaxed for short texts. Texts are never truncated. Null,
        empty and blank texts have no perplexity and are rejected. Any language (including null)
        without held-out trusted text falls back to the pooled threshold, which even good text may
        fail if it is mostly out of vocabulary. With no held-out text in any language there is no
        threshold, and all texts with words are kept. Rows that share an id are treated as one
        document, and rows with a null id are dropped.
        """
        texts = _with_language(docs, id_col, text_col, lang_col)
        pooled_threshold = F.lit(self.pooled_threshold).cast("double")
        length_factor = F.exp(TOKEN_NOISE / F.sqrt(F.col("n_words") + 1))
        is_accepted = F.coalesce(
            F.col("perplexity") <= F.col("threshold"), F.col("n_words") > 0
        )
        return (
            lookup_join(
                materialize(_score_texts(self.model, texts)), self.thresholds, "lang"
            )
            .withColumn(
                "threshold", F.coalesce("threshold", pooled_threshold) * length_factor
            )
            .select(
                "doc_id",
                "lang",
                "n_words",
                "perplexity",
                "threshold",
                is_accepted.alias("kept"),
            )
        )


def _with_language(
    docs: DataFrame, id_col: str, text_col: str, lang_col: str
) -> DataFrame:
    return select_texts(
        docs, id_col, text_col, col(lang_col).cast("string").alias("lang")
    )


def _score_texts(model: KneserNeyModel, texts: DataFrame) -> DataFrame:
    languages = texts.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    return model.perplexities(texts).join(languages, "doc_id")


def _compute_thresholds(
    histograms: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    lang_window = Window.partitionBy("lang")
    return (
        histograms.groupBy("lang", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("up_to", F.sum("count").over(lang_window.orderBy("bin")))
        .withColumn("documents", F.sum("count").over(lang_window))
        .filter(F.col("up_to") >= quantile * F.col("documents"))
        .groupBy("lang", "documents")
        .agg((tolerance * F.exp(F.min("bin") / BINS_PER_NAT)).alias("threshold"))
    )
