"""Topic modeling for review texts.

Reviews are too short for a mixed-membership model. Instead, clusters of co-occurring words seed the topics, reviews
that contain seed words train a naive Bayes model, and that model classifies every review. The full vocabulary and
all co-occurrences are used; only small matrices, sized by the number of topics, are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    col,
    count,
    desc,
    expr,
    forall,
    get,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from cartlake.functions import ColumnOrName
from cartlake.models.naive_bayes import NaiveBayesTextModel, assign_text_ids
from cartlake.operators.constants import to_array_literal
from cartlake.operators.joins import lookup_join
from cartlake.reports.reviews import tokenize_reviews
from cartlake.sinks.scratch import Store, workspace

_KEYWORDS_PER_TOPIC = 8
_SAME_TOPIC_COSINE = 0.5
# Oversampling the subspace makes the leading eigenvectors converge in fewer iterations.
_OVERSAMPLING_DIMENSIONS = 6
_SUBSPACE_ITERATIONS = 6
# Added to each word's document frequency, so that a few rare words that only occur together cannot form a topic.
_PRIOR_REVIEWS = 10


def assign_topics(reviews: DataFrame, n_topics: int = 8) -> DataFrame:
    """Return the most likely ``topic``, its probability and its keywords for each review with at least one word."""
    texts = assign_text_ids(tokenize_reviews(reviews))
    review_cols = ("review_id", "order_id", "review_score")
    multiword_texts = texts.filter("size(words) > 1")
    tokens = multiword_texts.selectExpr(
        "text_id", "1 / (size(words) - 1) AS share", "explode(words) AS word"
    )
    with workspace(texts.sparkSession) as store:
        vectors = _compute_word_vectors(tokens, max(n_topics - 1, 1), store)
        directions = _find_topic_directions(vectors, n_topics)
        if not directions:
            return texts.selectExpr(
                *review_cols,
                "0 AS topic",
                "1D AS topic_probability",
                "'' AS topic_words",
            )
        model = NaiveBayesTextModel(
            store(
                texts.join(_assign_seed_labels(tokens, vectors, directions), "text_id")
            ),
            len(directions),
        )

    topic = (array_position("probabilities", array_max("probabilities")) - 1).cast(
        "int"
    )
    return model.with_probabilities(texts).select(
        *review_cols,
        topic.alias("topic"),
        array_max("probabilities").alias("topic_probability"),
        get(lit(_extract_keywords(model.vocabulary)), topic).alias("topic_words"),
    )


def _compute_word_vectors(
    tokens: DataFrame, n_dimensions: int, store: Store
) -> DataFrame:
    """Compute an embedding ``vector`` and its norm (``length``) for each ``word``.

    Subspace iteration finds the leading eigenvectors of word co-occurrence in excess of chance. A word's ``image``
    is the mean vector of the other words in its reviews. Computing it takes one sum per review and one per word,
    so word pairs are never enumerated.
    """
    subspace_dim = n_dimensions + _OVERSAMPLING_DIMENSIONS

    def sum_elementwise(array_expr: str, alias: str) -> Column:
        return expr(
            f"array({', '.join(f'sum({array_expr}[{axis}])' for axis in range(subspace_dim))}) AS {alias}"
        )

    word_counts = tokens.groupBy("word").agg(
        count("*").alias("n_reviews"), F.sum("share").alias("own_share")
    )
    initial_vector = expr(
        f"transform(sequence(1, {subspace_dim}), axis -> xxhash64(word, axis) / 9e18)"
    )
    words = store(
        word_counts.withColumns(
            {"weight": col("n_reviews") + _PRIOR_REVIEWS, "image": initial_vector}
        )
    )
    context_mean = expr(
        "zip_with(around, vector, (all, own) -> (all - own_share * own) / weight)"
    )
    for _ in range(_SUBSPACE_ITERATIONS):
        words = words.withColumn("vector", _orthonormalize(words, subspace_dim))
        text_sums = (
            lookup_join(tokens, words, "word", "inner")
            .groupBy("text_id")
            .agg(sum_elementwise("vector", "sums"))
        )
        context_sums = (
            tokens.join(text_sums, "text_id")
            .groupBy("word")
            .agg(sum_elementwise("share * sums", "around"))
        )
        words = store(
            words.join(context_sums, "word")
            .withColumn("image", context_mean)
            .drop("around")
        )

    # Extract the leading eigenvectors within the subspace using the Rayleigh-Ritz method.
    projected = _sum_outer_products(
        words,
        "transform(vector, one -> one * weight)",
        "image",
        (subspace_dim, subspace_dim),
    )
    top_eigenvectors = np.linalg.eigh(-projected - projected.T).eigenvectors.T[
        :n_dimensions
    ]
    vectors = words.withColumn(
        "vector",
        transform(_matvec(top_eigenvectors, "image"), lambda x: x * sqrt("weight")),
    )
    return store(
        vectors.select("word", "vector", sqrt(_dot("vector", "vector")).alias("length"))
    )


def _orthonormalize(words: DataFrame, n_dimensions: int) -> Column:
    """Center and whiten the ``image`` vectors. Centering removes the component explained by chance co-occurrence."""
    augmented = array_append("image", 1.0)
    weighted = "transform(extended, one -> one * weight) || array(n_reviews)"
    moments = _sum_outer_products(
        words.withColumn("extended", augmented),
        weighted,
        "extended",
        (n_dimensions + 2, n_dimensions + 1),
    )
    mean = moments[-1, :-1] / max(moments[-1, -1], 1)
    centering = np.column_stack([np.eye(n_dimensions), -mean])
    variances, axes = np.linalg.eigh(centering @ moments[:-1] @ centering.T)
    above_tolerance = variances > max(1e-12 * variances.max(), 1e-18)
    whitening = (
        axes * above_tolerance / np.sqrt(np.where(above_tolerance, variances, 1))
    ).T
    return _matvec(whitening @ centering, augmented)


def _sum_outer_products(
    df: DataFrame, left_expr: str, right_col: str, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the outer product of an array expression and an array column over all rows."""
    exploded = df.selectExpr(right_col, f"posexplode({left_expr}) AS (row, factor)")
    sums = (expr(f"sum(factor * {right_col}[{column}])") for column in range(shape[1]))
    matrix = np.zeros(shape)
    for row, *values in exploded.groupBy("row").agg(*sums).collect():
        matrix[row] = values
    return matrix


def _dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _matvec(matrix: np.ndarray | list, vector: ColumnOrName) -> Column:
    rows = to_array_literal(({"row": list(row)} for row in matrix), "row array<double>")
    return transform(rows, lambda x: _dot(x["row"], vector))


def _project_onto_topics(directions: list[np.ndarray]) -> Column:
    """Project a word's vector onto each topic direction, giving 0 unless the cosine similarity exceeds the threshold."""
    threshold = _SAME_TOPIC_COSINE * col("length")
    return transform(
        _matvec(directions, "vector"), lambda x: when(x > threshold, x).otherwise(0.0)
    )


def _find_topic_directions(vectors: DataFrame, n_topics: int) -> list[np.ndarray]:
    """Greedily select up to ``n_topics`` unit vectors as topic directions.

    Words of the same topic have similar directions, while generic words lie near the origin. Each iteration starts
    a topic from the unassigned word with the largest norm, which also covers the words with a similar direction.
    """
    directions = []
    while len(directions) < n_topics:
        unassigned = vectors.filter(
            (col("length") > 1e-9)
            & forall(_project_onto_topics(directions), lambda x: x == 0)
        )
        seed_word = unassigned.orderBy(desc(F.round("length", 9)), "word").first()
        if seed_word is None:
            break
        directions.append(np.array(seed_word["vector"]) / seed_word["length"])
    return directions


def _assign_seed_labels(
    tokens: DataFrame, vectors: DataFrame, directions: list[np.ndarray]
) -> DataFrame:
    """Label each review that contains a seed word with the topic that has the largest sum of word projections."""
    seeds = vectors.select(
        "word", _project_onto_topics(directions).alias("reaches")
    ).filter("array_max(reaches) > 0")
    projection_sums = array(
        *(F.sum(col("reaches")[topic]) for topic in range(len(directions)))
    )
    topic_scores = (
        lookup_join(tokens, seeds, "word", "inner")
        .groupBy("text_id")
        .agg(projection_sums.alias("votes"))
    )
    return topic_scores.selectExpr(
        "text_id", "array_position(votes, array_max(votes)) - 1 AS label"
    )


def _extract_keywords(vocabulary: DataFrame) -> list[str]:
    """Return each topic's most distinctive words, relative to the average topic, as a space-separated string."""
    mean = (
        "aggregate(shares, 0D, (total, share) -> total + share) / size(shares) AS mean"
    )
    exploded = vocabulary.selectExpr(
        "word", mean, "posexplode(shares) AS (topic, share)"
    )
    rank = "row_number() OVER (PARTITION BY topic ORDER BY share * ln(share / mean) DESC, word) AS rank"
    top_words = (
        exploded.selectExpr("topic", "word", rank)
        .filter(f"rank <= {_KEYWORDS_PER_TOPIC}")
        .groupBy("topic")
    )
    keywords = top_words.agg(
        expr("array_join(sort_array(collect_list(struct(rank, word))).word, ' ')")
    )
    return [words for _, words in sorted(keywords.collect())]
