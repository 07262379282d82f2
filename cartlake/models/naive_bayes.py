"""Naive Bayes on binary word features. The model is stored as a DataFrame, so it scales to any vocabulary size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    log,
    monotonically_increasing_id,
    zeroifnull,
)

from cartlake.operators.joins import lookup_join
from cartlake.sinks.scratch import materialize

# Log-likelihoods are summed in fixed point, so identical texts get identical results regardless of summation order.
_UNITS_PER_NAT = 1e9


def assign_text_ids(texts: DataFrame) -> DataFrame:
    """Add a unique ``text_id`` and materialize the result. Each input row holds an array of distinct ``words``."""
    return materialize(texts.withColumn("text_id", monotonically_increasing_id()))


class NaiveBayesTextModel:
    """Classifier with Laplace smoothing, trained on rows with ``words`` and a ``label`` in ``range(n_labels)``."""

    def __init__(self, train_df: DataFrame, n_labels: int):
        self._labels = range(n_labels)
        label_counts = array(
            *(count_if(col("label") == label) for label in self._labels)
        )
        labeled_words = train_df.select("label", explode("words").alias("word"))
        word_counts = materialize(
            labeled_words.groupBy("word").agg(label_counts.alias("counts"))
        )
        totals = word_counts.agg(
            *(F.sum(col("counts")[label] + 1) for label in self._labels)
        ).first()
        likelihoods = (
            ((col("counts")[label] + 1) / (totals[label] or 1))
            for label in self._labels
        )
        # One row per ``word``; ``shares`` holds P(word | label) for each label.
        self.vocabulary = word_counts.select(
            "word", array(*likelihoods).alias("shares")
        )
        self._log_priors = np.log1p(train_df.agg(label_counts).first()[0]).tolist()

    def with_probabilities(self, texts: DataFrame) -> DataFrame:
        """Add per-label ``probabilities`` to the output of ``assign_text_ids``, ignoring out-of-vocabulary words."""
        known_words = lookup_join(
            texts.select("text_id", explode("words").alias("word")),
            self.vocabulary,
            "word",
            "inner",
        )
        fixed_point_sums = (
            F.sum((log(col("shares")[label]) * _UNITS_PER_NAT).cast("long"))
            for label in self._labels
        )
        joined = texts.join(
            known_words.groupBy("text_id").agg(
                array(*fixed_point_sums).alias("evidence")
            ),
            "text_id",
            "left",
        )
        log_likelihoods = (
            zeroifnull(col("evidence")[label]) / _UNITS_PER_NAT
            for label in self._labels
        )
        scored = joined.withColumn(
            "logs",
            array(
                *(
                    log_lik + log_prior
                    for log_lik, log_prior in zip(log_likelihoods, self._log_priors)
                )
            ),
        )
        softmax_sql = "transform(logs, own -> 1 / aggregate(logs, 0D, (total, other) -> total + exp(other - own)))"
        return scored.select(*texts.columns, expr(softmax_sql).alias("probabilities"))
