"""Model tests for holdout accuracy, data leakage and prediction coverage, including edge-case rows."""

import math
import os
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, pairwise, permutations
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from cartlake.functions.sql import days_between, parse_timestamp
from cartlake.jobs import JOBS
from cartlake.models.anomalies import score_suspicious_orders
from cartlake.models.categories import suggest_categories
from cartlake.models.customers import predict_repeat_propensity, segment_customers
from cartlake.models.forecast import forecast_orders
from cartlake.models.recommendations import recommend
from cartlake.models.sentiment import predict_sentiment
from cartlake.models.topics import assign_topics
from cartlake.plans.silver import build_order_facts
from cartlake.plans.sql import UNIQUE_CUSTOMERS, UNIQUE_ORDERS
from cartlake.reports.sql import CUSTOMER_RFM_SCORES
from cartlake.sources.exports import SCHEMAS, read_sources, read_table
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.tables import read_export_rows, make_df, write_exports

REVIEWS_WITH_WORDS_SQL = (
    r"(SELECT DISTINCT * FROM order_reviews WHERE regexp_matches(review_text, '\p{L}'))"
)
PURCHASES_SQL = f"""(
    SELECT DISTINCT customer_id, product_id, order_date < '2024-10-01' AS early
    FROM {UNIQUE_ORDERS} JOIN order_items USING (order_id)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
)"""

# For each model: the prediction column, its maximum valid value, and reference SQL for the non-predicted columns.
COVERAGE_CASES = {
    "review_sentiment_model": (
        "p_negative",
        1,
        f"""SELECT review_id, order_id, CASE WHEN review_score IN (1, 2, 4, 5) THEN review_score < 3 END AS is_negative
            FROM {REVIEWS_WITH_WORDS_SQL}
            WHERE (is_negative IS NOT NULL AND {parse_timestamp("reviewed_at")} < '2024-10-01') IS NOT TRUE""",
    ),
    "review_topics": (
        "topic",
        7,
        f"SELECT review_id, order_id, review_score FROM {REVIEWS_WITH_WORDS_SQL}",
    ),
    "delivery_days_model": (
        "predicted_days",
        1000,
        f"""SELECT order_id,
                   if(delivered_at >= order_date, {days_between("order_date", "delivered_at")}, NULL) AS actual_days
            FROM {UNIQUE_ORDERS} WHERE order_date >= '2024-10-01'""",
    ),
    "late_delivery_risk": (
        "p_late",
        1,
        f"""SELECT order_id, delivered_at::DATE > promised_date::DATE AS is_late
            FROM {UNIQUE_ORDERS} WHERE order_date >= '2024-10-01'""",
    ),
    "customer_segments": (
        "segment",
        4,
        f"SELECT customer_id, recency_days, frequency, monetary_cents FROM ({CUSTOMER_RFM_SCORES})",
    ),
    "repeat_purchase_propensity": (
        "p_again",
        1,
        f"""SELECT customer_id, count(*) FILTER (order_date < '2024-10-01') AS past_orders,
                   bool_or(order_date >= '2024-10-01' AND order_date < '2024-12-30') AS ordered_again
            FROM {UNIQUE_ORDERS} WHERE customer_id IS NOT NULL GROUP BY 1 HAVING past_orders > 0""",
    ),
    "product_recommendations": (
        "score",
        2,
        f"""WITH owned AS (FROM {PURCHASES_SQL} WHERE early)
            SELECT customer_id, unnest(generate_series(1, least(10, catalog - n))) AS recommendation_rank
            FROM (SELECT customer_id, count(*) AS n, (SELECT count(DISTINCT product_id) FROM owned) AS catalog
                  FROM owned GROUP BY 1)""",
    ),
    "state_order_forecast": (
        "predicted_orders",
        1e6,
        f"""WITH placed AS (FROM {UNIQUE_ORDERS} JOIN {UNIQUE_CUSTOMERS} USING (customer_id))
            SELECT *, (SELECT count(*) FROM placed WHERE customer_state = f.customer_state
                       AND order_date::DATE = forecast_day) AS actual_orders
            FROM (SELECT DISTINCT customer_state, DATE '2024-12-04' + unnest(range(28))::INT AS forecast_day
                  FROM placed WHERE order_date < '2024-12-04' AND customer_state IS NOT NULL) f""",
    ),
    "suspicious_order_scores": (
        "score",
        1000,
        f"SELECT order_id, customer_id FROM {UNIQUE_ORDERS}",
    ),
}


def roc_auc(rows) -> float:
    scored = pd.DataFrame(
        [row[-2:] for row in rows if row[-2] is not None], columns=["label", "score"]
    )
    n_pos = scored.label.sum()
    return (scored.score.rank()[scored.label].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(scored) - n_pos)
    )


@pytest.mark.parametrize("job", COVERAGE_CASES)
def test_every_row_gets_a_valid_prediction(job, result, data_dir):
    column, max_value, sql = COVERAGE_CASES[job]
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert_same_rows(result.select(expected.schema.names), expected)
    assert all(0 <= value <= max_value for value in result[column].to_pylist())


def test_sentiment_meets_auc_threshold_on_holdout(spark, sample_dir):
    assert (
        roc_auc(collect_rows(JOBS["review_sentiment_model"](spark, sample_dir))) >= 0.9
    )


def test_sentiment_ignores_case_and_unicode_form():
    # The review texts are synthetic.
    train_rows = [
        ("r1", "o1", 1, "péssimo produto", "2024-01-01"),
        ("r2", "o2", 5, "ótimo produto", "2024-01-01"),
    ]
    test_rows = [
        (None, None, 5, text, "2024-10-01")
        for text in ("péssimo", unicodedata.normalize("NFD", "PÉSSIMO!"))
    ]
    first, second = predict_sentiment(
        make_df("order_reviews", train_rows + test_rows), "2024-10-01"
    ).collect()
    assert first.p_negative == second.p_negative > 0.5


def generate_words(stem: str, n_words: int) -> list[str]:
    return [
        stem + "".join(letters)
        for letters in islice(permutations(ascii_lowercase, 4), n_words)
    ]


def test_sentiment_keeps_rare_words_in_large_vocabulary():
    # The review texts are synthetic.
    filler = " ".join(generate_words("w", 300_000))
    texts = [(1, filler), (5, filler), (1, "awful"), (5, "superb")]
    train_rows = [
        (f"r{n}", None, score, text, "2024-01-01")
        for n, (score, text) in enumerate(texts)
    ]
    test_rows = [
        (word, None, None, word, None) for word in ("awful", "superb", "unseen")
    ]
    scored = predict_sentiment(
        make_df("order_reviews", train_rows + test_rows), "2024-10-01"
    ).select("review_id", "p_negative")
    assert_same_rows(
        scored, [("awful", 2 / 3), ("superb", 1 / 3), ("unseen", 1 / 2)], tolerance=1e-6
    )


def test_topic_model_recovers_small_topic_of_rare_words():
    # The review texts are synthetic. Every word in the third topic is less frequent than 1,200 other words.
    rng = random.Random(2)
    sizes = {"late": (600, 6000), "broken": (600, 6000), "cheap": (300, 600)}
    topics = [
        (generate_words(stem, n_words), n_texts)
        for stem, (n_words, n_texts) in sizes.items()
    ]
    texts = [
        (n, " ".join(rng.sample(words, 6)))
        for n, (words, n_texts) in enumerate(topics)
        for _ in range(n_texts)
    ]
    reviews = make_df(
        "order_reviews", [(None, None, label, text, None) for label, text in texts]
    )
    label_by_topic = dict(
        collect_rows(
            pairs := assign_topics(reviews, n_topics=3)
            .select("topic", "review_score")
            .distinct()
            .toArrow()
        )
    )
    assert len(pairs) == 3 and sorted(label_by_topic.values()) == [0, 1, 2]


def test_topic_model_recovers_ground_truth_topics():
    # The review texts are synthetic.
    rng = random.Random(1)
    topics = [
        [stem + letter for letter in "abcdefghijklmnopqrst"]
        for stem in ("late", "broken", "cheap")
    ]
    filler = [f"the{letter}" for letter in "abcdefghij"]
    texts = [
        rng.sample(rng.sample(topics[n % 3], 4) + rng.sample(filler, 5), 9)
        for n in range(600)
    ]
    reviews = make_df(
        "order_reviews",
        [(f"r{n}", None, n % 3, " ".join(text), None) for n, text in enumerate(texts)],
    )
    actual = {
        (row.review_score, row.topic, row.topic_words)
        for row in assign_topics(reviews, n_topics=3).collect()
    }
    assert len(actual) == 3 and all(
        set(words.split()) <= set(topics[label]) for label, _, words in actual
    )


def write_exports_without_outcomes(
    data_dir: str, order_ids: set[str], output_dir
) -> str:
    """Copy the exports, setting the status, shipping time and delivery time of the given orders to null."""
    null_outcomes = dict.fromkeys(["order_status", "shipped_at", "delivered_at"])
    tables = {name: read_export_rows(data_dir, name) for name in SCHEMAS}
    tables["shop_orders"] = [
        row | null_outcomes if row["order_id"] in order_ids else row
        for row in tables["shop_orders"]
    ]
    return write_exports(output_dir, **tables)


def test_delivery_days_model_beats_median_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    [(median,)] = (
        connect_duckdb(sample_dir)
        .sql(
            f"""SELECT median({days_between("order_date", "delivered_at")}) FROM {UNIQUE_ORDERS}
            WHERE delivered_at >= order_date AND delivered_at < '2024-10-01'"""
        )
        .fetchall()
    )
    result = JOBS["delivery_days_model"](spark, sample_dir).toPandas().dropna()
    assert (result.actual_days - result.predicted_days).abs().mean() <= 0.8 * (
        result.actual_days - median
    ).abs().mean()
    masked_result = JOBS["delivery_days_model"](
        spark,
        write_exports_without_outcomes(sample_dir, set(result.order_id), tmp_path),
    ).toPandas()
    assert masked_result.actual_days.isna().all()
    assert np.allclose(
        masked_result.set_index("order_id").predicted_days[result.order_id],
        result.predicted_days,
    )


def test_late_risk_meets_auc_threshold_without_leakage(spark, sample_dir, tmp_path):
    result = collect_rows(JOBS["late_delivery_risk"](spark, sample_dir))
    assert roc_auc(result) >= 0.85
    masked_dir = write_exports_without_outcomes(
        sample_dir, {order_id for order_id, _, _ in result}, tmp_path
    )
    masked_result = JOBS["late_delivery_risk"](spark, masked_dir).drop("is_late")
    assert_same_rows(
        masked_result,
        [(order_id, p_late) for order_id, _, p_late in result],
        tolerance=1e-6,
    )


def test_category_imputation_meets_accuracy_threshold(spark, sample_dir):
    result = collect_rows(JOBS["product_category_imputation"](spark, sample_dir))
    assert all(product[-1] in "012" or label is None for product, label, _ in result)
    assert (
        np.mean([label == predicted for _, label, predicted in result if label]) >= 0.7
    )


@pytest.mark.parametrize("per_pass", [1, 10])
def test_categories_come_from_training_set_even_with_invalid_features(per_pass):
    train_rows = [
        ("a", "small", 1.0, 1.0, None, 0.0),
        ("b", "small", 2.0, 1.0, None, 0.0),
    ]
    train_rows.append(("c", "big", 90.0, None, None, 0.0))
    test_rows = [
        ("x1", "unseen", 80.0, 1.0, 5.0, 5.0),
        ("x2", None, math.nan, math.inf, None, -1.0),
    ]
    suggested = suggest_categories(
        make_df("products", train_rows + test_rows), col("product_id") >= "x", per_pass
    )
    assert_same_rows(suggested, [("x1", "unseen", "big"), ("x2", None, "small")])


def test_no_category_is_suggested_without_training_data():
    products = make_df("products", [("a", "toys", 1.0, 1.0, 1.0, 1.0)])
    assert collect_rows(suggest_categories(products, lit(True))) == [
        ("a", "toys", None)
    ]


def test_segments_are_compact_and_ordered_by_spending(spark, sample_dir):
    result = JOBS["customer_segments"](spark, sample_dir).toPandas()
    points = np.log1p(
        result[["monetary_cents", "frequency", "recency_days"]].clip(lower=0).to_numpy()
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == result.segment) >= 0.97
    assert ((points - centroids[result.segment]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_segments_do_not_depend_on_row_order(spark, sample_dir):
    facts = build_order_facts(read_sources(spark, sample_dir))
    assert_same_rows(segment_customers(facts), segment_customers(facts.repartition(5)))


def test_propensity_meets_auc_threshold_without_leakage(spark, sample_dir):
    orders = read_table(spark, sample_dir, "shop_orders")
    result = collect_rows(predict_repeat_propensity(orders, "2024-10-01"))
    assert roc_auc(result) >= 0.75
    pre_cutoff_result = predict_repeat_propensity(
        orders.where("trim(order_purchase_timestamp) < '2024-10-01'"), "2024-10-01"
    )
    assert_same_rows(
        pre_cutoff_result.select("customer_id", "p_again"),
        [(row[0], row[3]) for row in result],
        tolerance=1e-6,
    )


def test_recommendations_are_unpurchased_personalized_and_comparable_to_bestsellers(
    spark, sample_dir
):
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    recs = defaultdict(dict)
    for customer, product, before_cutoff in (
        connect_duckdb(sample_dir).sql(f"FROM {PURCHASES_SQL}").fetchall()
    ):
        (past_purchases if before_cutoff else future_purchases)[customer].add(product)
    for customer, _, product, score in sorted(
        collect_rows(JOBS["product_recommendations"](spark, sample_dir))
    ):
        recs[customer][product] = score
    for customer, scores in recs.items():
        assert len(scores) == 10 and not past_purchases[customer] & set(scores)
        assert list(scores.values()) == sorted(scores.values(), reverse=True)

    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    bestsellers = {
        customer: [p for p in popular if p not in history][:10]
        for customer, history in past_purchases.items()
    }
    hits, baseline_hits = (
        sum(bool(future_purchases[c] & set(top_k[c])) for c in past_purchases)
        for top_k in (recs, bestsellers)
    )
    assert hits >= 0.9 * baseline_hits
    assert (
        np.mean(
            [
                list(recs[customer]) != bestsellers[customer]
                for customer in past_purchases
            ]
        )
        > 0.5
    )


def test_recommendations_match_brute_force_top_k_over_full_histories():
    rng = random.Random(3)
    catalog = [f"p{i:02}" for i in range(60)]
    samples = (
        rng.choices(catalog, range(1, 61), k=rng.choice([2, 8, 150])) for _ in range(80)
    )
    histories = {
        f"c{i}": list(dict.fromkeys(sample)) for i, sample in enumerate(samples)
    }
    purchases = [
        (customer, position, item)
        for customer, history in histories.items()
        for position, item in enumerate(history)
    ]
    orders = [
        {
            "order_id": customer + item,
            "customer_id": customer,
            "order_purchase_timestamp": str(1900 + position),
        }
        for customer, position, item in purchases
    ]
    items = [
        {"order_id": customer + item, "product_id": item}
        for customer, _, item in purchases
    ]

    buyer_counts = Counter(item for _, _, item in purchases)
    transitions = Counter(
        pair
        for history in histories.values()
        for pair in [*pairwise(history), *pairwise(history[::-1])]
    )
    n_transitions = Counter(src for src, _ in transitions.elements())
    expected = []
    for customer, history in histories.items():
        rates = {
            item: max(
                0,
                *(
                    (transitions[src, item] - 0.9) / (n_transitions[src] + 20)
                    for src in history
                ),
            )
            for item in buyer_counts
        }
        ranked = sorted(
            (-buyer_counts[item] / len(purchases) - rates[item], item)
            for item in buyer_counts
            if item not in history
        )
        expected += [
            (customer, rank, item, -score)
            for rank, (score, item) in enumerate(ranked[:3], start=1)
        ]
    assert_same_rows(
        recommend(
            make_df("shop_orders", orders),
            make_df("order_items", items),
            "2024-10-01",
            3,
        ),
        expected,
    )


def test_recommends_remaining_products_when_customer_bought_most_of_catalog():
    purchases = {
        "bulk": range(2500),
        "other": range(2495, 2504),
        "all": range(2504),
        None: range(2600),
    }
    orders = [
        {
            "order_id": str(customer),
            "customer_id": customer,
            "order_purchase_timestamp": "2024",
        }
        for customer in purchases
    ]
    items = [
        {"order_id": str(customer), "product_id": f"p{n}"}
        for customer, product_ids in purchases.items()
        for n in product_ids
    ]
    recs = collect_rows(
        recommend(
            make_df("shop_orders", orders), make_df("order_items", items), "2024-10-01"
        )
    )
    assert Counter(customer for customer, *_ in recs) == {"bulk": 4, "other": 10}
    assert {product for customer, _, product, _ in recs if customer == "bulk"} == {
        "p2500",
        "p2501",
        "p2502",
        "p2503",
    }


def test_forecast_beats_trailing_mean_baseline_on_large_dataset(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    trailing_means = connect_duckdb(data_dir).sql(
        f"""SELECT customer_state, count(*) / 28 FROM {UNIQUE_ORDERS} JOIN {UNIQUE_CUSTOMERS} USING (customer_id)
            WHERE order_date >= '2024-11-06' AND order_date < '2024-12-04' GROUP BY 1"""
    )
    result = JOBS["state_order_forecast"](spark, data_dir).toPandas()
    baseline = result.customer_state.map(dict(trailing_means.fetchall())).fillna(0)
    assert (
        abs(result.predicted_orders - result.actual_orders).sum()
        <= 0.95 * abs(baseline - result.actual_orders).sum()
    )


def test_forecast_captures_seasonality_and_trend_but_ignores_past_spike():
    rng = np.random.default_rng(0)
    first_day = date(2024, 12, 4)
    orders = []
    trailing_counts = Counter()
    true_means = {}
    for offset in range(-200, 28):
        day = first_day + timedelta(days=offset)
        demand = (
            (90 + 0.2 * offset)
            * (0.5 if day.weekday() >= 5 else 1.2)
            * (3 if -6 <= offset <= -3 else 1)
        )
        for state, share in (("AA", 0.75), ("BB", 0.24), ("CC", 0.01)):
            true_means[state, day] = demand * share
            count = rng.poisson(demand * share)
            trailing_counts[state] += count * (-28 <= offset < 0)
            base_order = {"customer_id": state, "order_purchase_timestamp": str(day)}
            orders += [
                base_order | {"order_id": f"{day}{state}{n}"} for n in range(count)
            ]
    customers = make_df(
        "customers", [(state, None, None, state) for state in trailing_counts]
    )
    result = forecast_orders(
        make_df("shop_orders", orders), customers, str(first_day)
    ).toPandas()
    baseline = result.customer_state.map(trailing_counts) / 28
    oracle = np.array(
        [true_means[key] for key in zip(result.customer_state, result.forecast_day)]
    )
    assert (
        abs(result.predicted_orders - oracle).sum()
        <= 0.25 * abs(baseline - oracle).sum()
    )
    # The true Poisson means set the noise floor: no forecast can be expected to fit the sampled counts better.
    assert (
        abs(result.predicted_orders - result.actual_orders).sum()
        <= 1.1 * abs(oracle - result.actual_orders).sum()
    )


def test_injected_anomalies_rank_first_with_correct_reason():
    order_ids = [f"{i:03}" for i in range(200)]
    items = [(order_id, 1, "p1", "s1", None, 10.0, 2.0) for order_id in order_ids]
    payments = [(order_id, 1, "card", 1, 12.0, None, None) for order_id in order_ids]
    payments += [("007", 2, "card", 1, 900.0, None, None)]
    payments += [("100", n, "voucher", 1, 0.0, None, None) for n in range(2, 20)]
    ranked = score_suspicious_orders(
        make_df(
            "shop_orders",
            [{"order_id": order_id, "customer_id": order_id} for order_id in order_ids],
        ),
        make_df("order_items", items),
        make_df("order_payments", payments),
        make_df("customers", [{"customer_id": order_id} for order_id in order_ids]),
    )
    flagged = ranked.where("score > 0").select(
        "suspicion_rank", "order_id", "main_reason"
    )
    assert_same_rows(flagged, [(1, "007", "overpaid"), (2, "100", "many_payments")])
