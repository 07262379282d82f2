"""Review reports: scores by delivery delay, sentiment terms and seller scorecards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    datediff,
    expr,
    greatest,
    least,
    lit,
    sha2,
    struct,
    try_divide,
    unhex,
)

from cartlake.functions import alias_columns
from cartlake.functions.amounts import total
from cartlake.functions.text import words
from cartlake.functions.times import truncate_to_day, parse_time
from cartlake.operators.joins import lookup_join, union_all
from cartlake.plans.entities import deduplicate_by_key, deduplicate_orders
from cartlake.sinks.scratch import materialize

_VALID_SCORE_CONDITION = "review_score BETWEEN 1 AND 5"


def is_negative() -> Column:
    """Return true for a ``review_score`` of 1 or 2, false for 4 or 5, and null otherwise."""
    return expr(
        "CASE WHEN review_score IN (1, 2) THEN true WHEN review_score IN (4, 5) THEN false END"
    )


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews containing at least one word and replace their text with distinct tokens in ``words``."""
    text_reviews = reviews.filter(r"review_text RLIKE r'\p{L}'").distinct()
    return text_reviews.withColumn("words", array_distinct(words("review_text"))).drop(
        "review_text"
    )


def score_by_delay(
    orders: DataFrame, reviews: DataFrame, max_days: int = 14
) -> DataFrame:
    """Aggregate review scores by days delivered after the promised date, clamped to +/- ``max_days``.

    Each order uses the score of its latest review, with ties broken by the lowest score.
    """
    latest_review = F.max(
        struct(parse_time("reviewed_at"), (-col("review_score")).alias("negated"))
    )
    order_scores = (
        reviews.filter(_VALID_SCORE_CONDITION)
        .groupBy("order_id")
        .agg((-latest_review["negated"]).alias("score"))
    )
    delay = datediff(truncate_to_day("delivered_at"), truncate_to_day("promised_date"))
    deliveries = deduplicate_orders(
        orders.select("order_id", "delivered_at", "promised_date")
    ).dropna()
    clamped_delay = least(greatest(delay, lit(-max_days)), lit(max_days))
    return (
        deliveries.join(order_scores, "order_id")
        .groupBy(clamped_delay.alias("delay_days"))
        .agg(
            count("*").alias("n_orders"),
            avg("score").alias("mean_score"),
            expr("avg(int(score <= 2)) AS negative_share"),
        )
    )


def sentiment_terms(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Count negative and positive reviews per term and compute the Laplace-smoothed ratio of the two rates."""
    tokenized_reviews = tokenize_reviews(
        reviews.withColumn("negative", is_negative()).filter("negative IS NOT NULL")
    )
    # Append an empty-string sentinel term to every review; its counts give the total reviews in each class.
    review_terms = tokenized_reviews.selectExpr(
        "negative", "explode(array_append(words, '')) AS term"
    )
    term_counts = review_terms.groupBy("term").agg(
        expr("count_if(negative) AS n_negative"),
        expr("count_if(NOT negative) AS n_positive"),
    )
    term_counts = materialize(term_counts)
    class_ratio = (
        term_counts.filter("term = ''")
        .selectExpr("(n_positive + 2) / (n_negative + 2)")
        .scalar()
    )
    frequent_terms = term_counts.filter(
        f"term != '' AND n_negative + n_positive >= {min_reviews}"
    )
    return frequent_terms.withColumn(
        "negative_ratio", expr("(n_negative + 1) / (n_positive + 1)") * class_ratio
    )


def seller_scorecard(
    items: DataFrame, orders: DataFrame, reviews: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return sales, the share of items shipped late and the mean order review score for each seller."""
    # Deduplicate on a hash of the review text: it identifies duplicates just as well and shuffles far less data.
    valid_reviews = (
        reviews.filter(_VALID_SCORE_CONDITION)
        .withColumn("review_text", unhex(sha2("review_text", 256)))
        .distinct()
    )
    shipments = orders.select("order_id", parse_time("shipped_at").alias("shipped_at"))
    order_summaries = (
        union_all([shipments, valid_reviews.select("order_id", "review_score")])
        .groupBy("order_id")
        .agg(
            F.min("shipped_at").alias("shipped_at"), avg("review_score").alias("score")
        )
    )
    seller_items = items.filter("seller_id IS NOT NULL").withColumn(
        "ship_by", parse_time("ship_by")
    )
    seller_orders = (
        lookup_join(seller_items, order_summaries, "order_id")
        .groupBy("seller_id", "order_id")
        .agg(
            count("*").alias("units"),
            total("price").alias("revenue"),
            expr("count(shipped_at > ship_by) AS timed"),
            expr("count_if(shipped_at > ship_by) AS late"),
            F.max("score").alias("score"),
        )
    )
    metrics = {
        "units": F.sum("units"),
        "item_revenue": F.sum("revenue"),
        "n_orders": count("order_id"),
        "late_share": try_divide(F.sum("late"), F.sum("timed")),
        "mean_score": avg("score"),
    }
    scorecards = seller_orders.groupBy("seller_id").agg(*alias_columns(metrics))
    with_state = scorecards.join(
        deduplicate_by_key(sellers, "seller_id"), "seller_id", "left"
    )
    return with_state.select("seller_id", "seller_state", *metrics)
