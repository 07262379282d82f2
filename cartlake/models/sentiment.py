"""Sentiment classification for detecting negative reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from cartlake.functions.times import parse_time, utc_literal
from cartlake.models.naive_bayes import NaiveBayesTextModel, assign_text_ids
from cartlake.reports.reviews import is_negative, tokenize_reviews


def predict_sentiment(reviews: DataFrame, cutoff: str) -> DataFrame:
    """Predict ``p_negative`` for every review outside the training set.

    Trains a naive Bayes model on the full vocabulary of reviews with a clearly positive or negative score that
    predate the cutoff.
    """
    in_training = coalesce(
        is_negative().isNotNull() & (parse_time("reviewed_at") < utc_literal(cutoff)),
        lit(False),
    )
    texts = assign_text_ids(
        tokenize_reviews(reviews).withColumns(
            {"is_negative": is_negative(), "in_training": in_training}
        )
    )
    model = NaiveBayesTextModel(
        texts.filter("in_training").selectExpr("words", "int(is_negative) AS label"),
        n_labels=2,
    )
    scored = model.with_probabilities(texts.filter("NOT in_training"))
    return scored.selectExpr(
        "review_id", "order_id", "is_negative", "probabilities[1] AS p_negative"
    )
