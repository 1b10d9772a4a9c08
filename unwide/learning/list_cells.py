"""Classify cells as lists or as single values with commas (names, addresses, amounts, sentences)."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import col, require_columns
from unwide.functions.text import split_trimmed_items
from unwide.runtime import report_frame

_N_FEATURES = 1 << 13
_SCORE_DIGITS = 4


def _word_shape(text: Column) -> Column:
    """Collapse runs of uppercase letters to ``A``, other letters to ``a`` and digits to ``9``."""
    for pattern, symbol in (
        (r"\p{Lu}++", "A"),
        (r"[\p{L}\p{M}&&[^\p{Lu}]]++", "a"),
        (r"\p{N}++", "9"),
    ):
        text = F.regexp_replace(text, pattern, symbol)
    return text


def _prefix_features(prefix: str, values: Column) -> Column:
    return F.transform(
        F.array_distinct(values), lambda value: F.concat(F.lit(f"{prefix}:"), value)
    )


def _with_features(df: DataFrame, text: Column) -> DataFrame:
    """Extract features from the full text and hash them into ``__features``.

    List items tend to share a word shape, while the parts of a single value differ. The features
    therefore cover item shapes, their distinct count, the context of each comma, and the words.
    """
    n_items = F.size("__shapes")
    n_shapes = F.size(F.array_distinct("__shapes"))
    summary_terms = F.array(
        F.format_string("shapes=%s", F.least(n_shapes, F.lit(4))),
        F.format_string("items=%s/%s", F.least(n_items, F.lit(5)), n_shapes == 1),
        F.format_string(
            "first=%s/%s", F.element_at("__shapes", 1), F.least(n_items, F.lit(3))
        ),
        F.format_string("last=%s", F.element_at("__shapes", -1)),
        F.format_string("ends=%s", F.right("__shape", F.lit(1))),
    )
    terms = F.concat(
        summary_terms,
        _prefix_features("shape", F.col("__shapes")),
        _prefix_features(
            "comma", F.regexp_extract_all("__shape", F.lit(r"(?s).?,\s*+.?"), 0)
        ),
        _prefix_features("word", F.regexp_extract_all(text, F.lit(r"\p{L}++"), 0)),
    )
    terms_df = (
        df.withColumn("__shape", _word_shape(text))
        .withColumn("__shapes", split_trimmed_items(F.col("__shape")))
        .withColumn("__clues", terms)
    )
    hashing_tf = HashingTF(
        inputCol="__clues", outputCol="__features", numFeatures=_N_FEATURES
    )
    return hashing_tf.transform(terms_df).drop("__shape", "__shapes", "__clues")


class ListClassifier:
    """Logistic regression classifier over a cell's word shapes and words."""

    def __init__(self, model: LogisticRegressionModel):
        self.model = model

    @classmethod
    def train(
        cls, cells: DataFrame, text_column: str, label_column: str
    ) -> ListClassifier:
        """Fit the classifier on rows where both the text and the boolean label are non-null."""
        require_columns(cells, [text_column, label_column])
        labeled_df = cells.select(
            col(text_column), col(label_column).cast("double")
        ).dropna()
        # Add one empty example per class so the fit is defined on small or single-class inputs.
        prior_df = report_frame(
            cells.sparkSession, [("", 0), ("", 1)], "text string, label double"
        )
        training_df = prior_df.union(labeled_df).groupBy("text", "label").count()
        # Sort to fix the floating-point summation order, which makes the model reproducible.
        training_df = training_df.sortWithinPartitions("text", "label")
        estimator = LogisticRegression(
            featuresCol="__features",
            weightCol="count",
            probabilityCol="__probability",
            rawPredictionCol="",
            predictionCol="",
            regParam=3e-4,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        return cls(estimator.fit(_with_features(training_df, F.col("text"))))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.model.save(path)

    @classmethod
    def load(cls, path: str) -> ListClassifier:
        """Load a model written by ``save``."""
        return cls(LogisticRegressionModel.load(path))

    def score(self, cells: DataFrame, text_column: str) -> DataFrame:
        """Add ``list_score`` (the probability that the text is a list) and ``predicted_list``."""
        require_columns(cells, [text_column])
        text = col(text_column)
        scored_df = self.model.transform(
            _with_features(cells, F.coalesce(text, F.lit("")))
        )
        probability = F.round(vector_to_array(F.col("__probability"))[1], _SCORE_DIGITS)
        return (
            scored_df.withColumn("list_score", F.when(text.isNotNull(), probability))
            .withColumn("predicted_list", F.col("list_score") >= 0.5)
            .drop("__features", "__probability")
        )


def accuracy(predictions: DataFrame, label_column: str) -> DataFrame:
    """Return one row of ``n_cells``, ``n_errors`` and ``accuracy`` over scored, labeled cells."""
    is_correct = F.col("predicted_list") == col(label_column)
    return predictions.agg(
        F.count(is_correct).alias("n_cells"),
        F.count_if(~is_correct).alias("n_errors"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )
