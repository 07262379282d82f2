"""Predict a product's category from its weight and dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    struct,
    transform,
)

from cartlake.functions.amounts import positive_or_null
from cartlake.operators.constants import collect_as_literal
from cartlake.plans.entities import deduplicate_by_key
from cartlake.sinks.scratch import materialize

FEATURE_COLUMNS = ("weight_g", "length_cm", "height_cm", "width_cm")
CATEGORIES_PER_PASS = 4096

_MIN_VARIANCE = 1e-4


def suggest_categories(
    products: DataFrame, held_out: Column, batch_size: int = CATEGORIES_PER_PASS
) -> DataFrame:
    """Return a ``predicted_category`` for each product that is uncategorized or ``held_out`` for evaluation.

    The model is Gaussian naive Bayes on log-transformed features, with one pooled variance per feature so that rare
    categories are scored fairly. Missing or invalid features are omitted from a product's score. Category statistics
    are sent to the tasks in batches of ``batch_size``; a typical catalog fits in one batch.
    """
    catalog = deduplicate_by_key(products, "product_id").select(
        "product_id",
        col("product_category_name").alias("known_category"),
        (col("product_category_name").isNotNull() & ~held_out).alias("in_training"),
        *(log(positive_or_null(feature)).alias(feature) for feature in FEATURE_COLUMNS),
    )
    catalog = materialize(catalog)
    category_stats = (
        catalog.filter("in_training")
        .groupBy(col("known_category").alias("category"))
        .agg(
            count("*").alias("size"),
            *(
                expr(
                    f"struct(avg({c}) AS mean, var_pop({c}) AS variance, count({c}) AS n) AS {c}"
                )
                for c in FEATURE_COLUMNS
            ),
        )
    )
    category_stats = materialize(category_stats)
    n_categories, *pooled_moments = category_stats.selectExpr(
        "count(*)", *map(_pooled_moments_sql, FEATURE_COLUMNS)
    ).first()

    def score_category(stats: Column) -> Column:
        score = log(stats["size"])
        for feature, (mean, variance) in zip(FEATURE_COLUMNS, pooled_moments):
            deviation = col(feature) - coalesce(stats[feature]["mean"], lit(mean))
            score -= coalesce(
                deviation * deviation / (2 * max(variance or 0.0, _MIN_VARIANCE)),
                lit(0.0),
            )
        return struct(score.alias("score"), stats["category"].alias("category"))

    predictions = catalog.filter("NOT in_training").withColumn("best", lit(None))
    for offset in range(0, max(n_categories, 1), batch_size):
        batch = collect_as_literal(
            category_stats.orderBy("category").offset(offset).limit(batch_size),
            batch_size,
        )
        best = greatest("best", array_max(transform(batch, score_category)))
        predictions = (materialize(predictions) if offset else predictions).withColumn(
            "best", best
        )
    return predictions.selectExpr(
        "product_id", "known_category", "best.category AS predicted_category"
    )


def _pooled_moments_sql(measure: str) -> str:
    """Return SQL for a feature's overall mean and pooled within-category variance."""
    mean = f"try_divide(sum({measure}.mean * {measure}.n), sum({measure}.n))"
    variance = f"try_divide(sum({measure}.variance * {measure}.n), sum(greatest({measure}.n - 1, 0)))"
    return f"array({mean}, {variance})"
