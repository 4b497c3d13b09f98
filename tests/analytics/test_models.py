"""Evaluate the models on held-out orders against simple baselines."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from starloom.models import queries
from starloom.models.demand import forecast_daily_units
from starloom.models.recommendations import PRIOR_PURCHASES
from starloom.models.return_risk import ReturnRiskModel
from starloom.plans.gold import Calendar
from tests.support.frames import day, create_dataframe, collect_sorted_rows, values
from tests.support.statements import run_sql_with_definitions, collect_query_result


def area_under_curve(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return np.mean(np.sign(scores[labels, None] - scores[None, ~labels])) / 2 + 0.5


def get_purchases(folder, date_filter):
    purchases = defaultdict(set)
    sql = f"SELECT customer_id, product_id FROM lines WHERE product_id IS NOT NULL AND {date_filter}"
    for customer, product in run_sql_with_definitions(folder, sql):
        purchases[customer].add(product)
    return purchases


def collect_recommendations(spark, folder):
    recommendations = defaultdict(list)
    for customer, rank, product in collect_query_result(
        queries.product_recommendations, spark, folder
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    return recommendations


def test_return_risk_holdout_auc_is_comparable_to_category_baseline(
    spark, larger_sample_dir
):
    baseline_sql = """
        WITH orders AS (
            SELECT order_id, order_date < DATE '2026-09-01' AS is_early, category_id,
                   EXISTS (FROM current_returns r WHERE r.order_id = lines.order_id) AS returned
            FROM lines LEFT JOIN current_products USING (product_id)
            QUALIFY order_item_id = min(order_item_id) OVER (PARTITION BY order_id)
        )
        SELECT order_id, returned,
               coalesce(avg(returned::INT) FILTER (is_early) OVER (PARTITION BY category_id),
                        avg(returned::INT) FILTER (is_early) OVER ())
        FROM orders QUALIFY NOT is_early
    """
    order_ids, labels, risks = zip(
        *collect_query_result(queries.return_risk_model, spark, larger_sample_dir)
    )
    *expected, baseline_rates = zip(
        *run_sql_with_definitions(larger_sample_dir, baseline_sql)
    )
    assert [order_ids, labels] == expected
    assert 0 <= min(risks) <= max(risks) <= 1
    assert (
        area_under_curve(labels, risks)
        >= area_under_curve(labels, baseline_rates) - 0.02
    )
    rescored = collect_sorted_rows(
        queries.return_risk_scores(spark.newSession(), larger_sample_dir)
    )
    assert rescored == list(zip(order_ids, risks))


def test_model_without_positive_labels_scores_identically_after_reload(spark, tmp_path):
    schema = (
        "log_value double, category struct<category_id: bigint>, was_returned boolean"
    )
    categories = [{"category_id": category} for category in (1, None, 2)]
    orders_df = create_dataframe(
        schema, [(2.0, category, False) for category in categories]
    )
    model = ReturnRiskModel.train(
        orders_df.where("category.category_id IS DISTINCT FROM 2")
    )
    model.save(str(tmp_path))
    scored_df = model.score(orders_df)
    reloaded_model = ReturnRiskModel.load(spark, str(tmp_path))
    columns = ("category.category_id", "risk")
    assert collect_sorted_rows(
        reloaded_model.score(orders_df), *columns
    ) == collect_sorted_rows(scored_df, *columns)
    assert all(0 <= risk < 0.5 for risk in values(scored_df, "risk"))


def test_segments_are_compact_clusters_of_exact_rfm_features(spark, larger_sample_dir):
    rfm_sql = """
        SELECT customer_id, (SELECT max(order_date) FROM lines) - max(order_date),
               count(DISTINCT order_id), sum(line_total)
        FROM lines WHERE order_date IS NOT NULL GROUP BY customer_id
    """
    customers = collect_query_result(
        queries.customer_segments, spark, larger_sample_dir
    )
    assert [row[:-1] for row in customers] == run_sql_with_definitions(
        larger_sample_dir, rfm_sql
    )

    features = np.log1p(np.array([row[1:-1] for row in customers], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[-1] for row in customers])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


def test_recommendation_hit_rate_meets_best_seller_baseline(spark, larger_sample_dir):
    train_purchases = get_purchases(larger_sample_dir, "order_date < DATE '2026-10-01'")
    holdout_purchases = get_purchases(
        larger_sample_dir, "order_date >= DATE '2026-10-01'"
    )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = collect_recommendations(spark, larger_sample_dir)
    hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        eligible = [product for product in best_sellers if product not in products]
        assert len(set(recommendations[customer]) & set(eligible)) == min(
            10, len(eligible)
        )
        hits += not holdout_purchases[customer].isdisjoint(recommendations[customer])
        baseline_hits += not holdout_purchases[customer].isdisjoint(eligible[:10])
    assert hits >= baseline_hits


def test_recommendations_match_brute_force_scoring(spark, messy_dir, any_size):
    train_purchases = get_purchases(messy_dir, "order_date < DATE '2026-10-01'")
    get_category = dict(
        run_sql_with_definitions(
            messy_dir, "SELECT product_id, category_id FROM current_products"
        )
    ).get
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    category_totals = Counter(map(get_category, buyer_counts.elements()))
    recommendations = collect_recommendations(spark, messy_dir)
    for customer, products in train_purchases.items():
        category_counts = Counter(map(get_category, products))
        affinities = {
            c: category_counts[c] / category_totals[c]
            + PRIOR_PURCHASES / category_totals.total()
            for c in category_totals
        }
        scores = {
            p: buyer_counts[p] * affinities[get_category(p)]
            for p in buyer_counts.keys() - products
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [
            scores[product] for product in recommendations[customer]
        ] == pytest.approx(top_scores)


def test_forecast_matches_least_squares_fit():
    daily_units = np.random.default_rng(1).integers(0, 9, size=47)
    rows = [
        ("Home", day(n).date(), int(units))
        for n, units in enumerate(daily_units)
        if units
    ]
    unseen_category_row = ("Garden", day(41).date(), 3)
    lines_df = create_dataframe(
        "category_name string, order_date date, qty int", [*rows, unseen_category_row]
    )
    training_range = Calendar(date(2026, 1, 1), day(39).date())
    forecast_df = forecast_daily_units(
        lines_df, training_range, Calendar(day(40).date(), day(46).date())
    )

    design_matrix = np.array([[n, *np.eye(7)[n % 7]] for n in range(47)])
    weights = np.linalg.lstsq(design_matrix[:40], daily_units[:40], rcond=None)[0]
    assert collect_sorted_rows(forecast_df) == [
        (
            "Home",
            day(n).date(),
            pytest.approx(design_matrix[n] @ weights),
            daily_units[n],
        )
        for n in range(40, 47)
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.return_risk_model,
        queries.customer_segments,
        queries.product_recommendations,
    ],
)
def test_empty_dataset_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
