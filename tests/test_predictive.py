"""Test the models against simple baselines on holdout data and against known synthetic effects."""

import math
import random
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import by_sql, data_dir, make_line, silver, collect_sorted_tuples
from tillbook.operators.dimensions import product_master
from tillbook.predictive import (
    anomalies,
    catalogue,
    clusters,
    discounts,
    forecast,
    queries,
    recommend,
    risk,
)
from tillbook.schemas import BRONZE
from tillbook.sources.extracts import read_cleaned_lines

LATER_ORDER_DATE = {"order_date": "8/1/2024"}
NULL_LINE = {**dict.fromkeys(BRONZE), "order_id": "blank"}


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def brier_score(labels, probabilities):
    return ((labels.astype(float) - probabilities) ** 2).mean()


@pytest.fixture(scope="module")
def large_sample(spark):
    columns = (
        "order_year_month",
        "customer_id",
        "product_id",
        "region",
        "category",
        "sales",
    )
    return (
        read_cleaned_lines(spark, data_dir("sf0.1"))
        .select(*columns)
        .toArrow()
        .to_pandas()
    )


def test_loss_prediction_beats_discount_baseline(spark):
    lines = (
        by_sql("silver_lines", data_dir("sf0.01")).to_pandas().dropna(subset="profit")
    )
    train = lines[lines.order_year < 2024]
    holdout = lines[lines.order_year >= 2024]
    scored = queries.loss_prediction(spark, data_dir("sf0.01")).toArrow().to_pandas()
    labels = scored.is_loss_making
    predicted = scored.loss_probability
    assert len(scored) == len(holdout)
    assert predicted.between(0, 1).all()
    assert roc_auc(labels, predicted) > roc_auc(
        holdout.is_loss_making, holdout.discount.fillna(0)
    )
    base_rate = train.is_loss_making.mean()
    assert brier_score(labels, predicted) < brier_score(labels, base_rate)


def test_loss_prediction_avoids_target_leakage_and_handles_nulls(spark):
    history = [make_line(discount=n / 20, profit=10.0 - n) for n in range(20)]
    matched_pair = [
        make_line(**LATER_ORDER_DATE, profit=30.0),
        make_line(**LATER_ORDER_DATE, profit=-30.0, ship_date=None),
    ]
    lines = silver(
        spark,
        [*history, *matched_pair, {**NULL_LINE, **LATER_ORDER_DATE, "profit": 1.0}],
    )
    scored = risk.predict_losses(lines, queries.LAST_YEAR_CUTOFF)
    (_, null_score), (_, first_score), (_, second_score) = collect_sorted_tuples(
        scored, "row_id", "loss_probability"
    )
    assert first_score == second_score
    assert 0 <= null_score <= 1


def test_churn_prediction_matches_recency_baseline_and_is_calibrated(spark):
    scored = queries.churn_prediction(spark, data_dir("sf0.1")).toArrow().to_pandas()
    churned = scored.churned
    predicted = scored.churn_probability
    assert scored.customer_id.is_unique
    assert roc_auc(churned, predicted) >= roc_auc(churned, scored.recency_days) - 0.03
    assert brier_score(churned, predicted) < brier_score(churned, churned.mean())


def test_orders_after_cutoff_affect_churn_labels_but_not_predictions(spark):
    """Each customer orders monthly from January 2022 until they churn permanently."""
    orders = [
        make_line(
            customer_id=f"C{tenure:02}",
            order_date=f"{month % 12 + 1}/15/{2022 + month // 12}",
        )
        for tenure in range(1, 37)
        for month in range(tenure)
    ]
    lines = silver(
        spark, [*orders, *orders[:50], NULL_LINE, make_line(order_date=None)]
    )
    history = lines.where(col("order_date") < lit(queries.LAST_HALF_YEAR_CUTOFF))
    full_result, history_result = (
        risk.predict_churn(df, queries.LAST_HALF_YEAR_CUTOFF)
        .sort("customer_id")
        .toArrow()
        .to_pandas()
        for df in (lines, history)
    )
    assert list(full_result.churned) == [True] * 30 + [False] * 6
    assert roc_auc(full_result.churned, full_result.churn_probability) > 0.95
    assert history_result.churned.all()
    assert list(full_result.churn_probability) == pytest.approx(
        list(history_result.churn_probability), abs=1e-6
    )


def reference_kmeans_cost(points, rng):
    """Run k-means from five random points and return the within-cluster sum of squares."""
    centroids, assignments = points[rng.sample(range(len(points)), 5)], None
    while True:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        if np.array_equal(assignments, distances.argmin(axis=1)):
            return distances.min(axis=1).sum()
        assignments = distances.argmin(axis=1)
        centroids = np.array(
            [points[assignments == n].mean(axis=0) for n in np.unique(assignments)]
        )


def test_clustering_converges_with_cost_near_reference_kmeans(spark):
    customers = (
        queries.customer_clusters(spark, data_dir("sf0.01")).toArrow().to_pandas()
    )
    log_features = np.log1p(
        customers[list(clusters.MEASURES)].clip(lower=0).to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assignments = customers.cluster_no.to_numpy() - 1
    assert set(assignments) == set(range(5))
    centroids = np.array([points[assignments == n].mean(axis=0) for n in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.97
    min_cost = min(
        reference_kmeans_cost(points, random.Random(seed)) for seed in range(10)
    )
    assert ((points - centroids[assignments]) ** 2).sum() <= 1.25 * min_cost


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_up_to_k_distinct_points_each_get_a_cluster(spark, distinct_points):
    lines = [
        make_line(customer_id=f"C{n}", sales=10.0 ** (n % distinct_points))
        for n in range(20)
    ]
    result = (
        clusters.cluster_customers(silver(spark, lines)).drop("customer_id").distinct()
    )
    assert collect_sorted_tuples(result, "cluster_no") == [
        (n + 1,) for n in range(distinct_points)
    ]


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, large_sample):
    lines = large_sample.dropna(
        subset=["customer_id", "product_id", "order_year_month"]
    )
    is_train = lines.order_year_month < "2024"
    train_pairs, holdout_pairs = (
        set(zip(split.customer_id, split.product_id))
        for split in (lines[is_train], lines[~is_train])
    )
    buyer_counts = lines[is_train].groupby("product_id").customer_id.nunique()
    best_sellers = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    baseline = {
        (customer, product)
        for customer in lines[is_train].customer_id.unique()
        for product in islice(
            (p for p in best_sellers if (customer, p) not in train_pairs), 10
        )
    }

    result = (
        queries.product_recommendations(spark, data_dir("sf0.1")).toArrow().to_pandas()
    )
    recommended = set(zip(result.customer_id, result.product_id))
    assert len(recommended) == len(result) == len(baseline)
    assert not recommended & train_pairs
    assert len(recommended & holdout_pairs) > len(baseline & holdout_pairs)
    assert not (
        result.sort_values("rank_no").groupby("customer_id").score.diff() > 0
    ).any()


def test_recommends_all_unpurchased_products_in_small_catalogue(spark):
    purchases = {"all": "abc", "most": "ab", "one": "a"}
    lines = [
        make_line(customer_id=customer, product_id=item)
        for customer in purchases
        for item in purchases[customer]
    ]
    lines.append(make_line(customer_id="one", product_id="later", **LATER_ORDER_DATE))
    recommendations = recommend.recommend_products(
        silver(spark, lines), queries.LAST_YEAR_CUTOFF
    )
    assert collect_sorted_tuples(recommendations.drop("score")) == [
        ("most", 1, "c"),
        ("one", 1, "b"),
        ("one", 2, "c"),
    ]


def test_recommender_handles_customer_with_over_ten_thousand_products(spark):
    def make_purchases(customer_id, order_expr, product_expr, count):
        return spark.range(count).selectExpr(
            f"'{customer_id}' AS customer_id",
            f"string({order_expr}) AS order_id",
            f"string({product_expr}) AS product_id",
            "DATE '2016-01-08' AS order_date",
        )

    bulk_order = make_purchases("guest", "'all'", "id", 12_000)
    pair_orders = make_purchases("guest", "id div 2", "11998 + id % 2", 40)
    lines = bulk_order.union(pair_orders).union(
        make_purchases("small", "'own'", "11999 + id", 3)
    )
    recommendations = collect_sorted_tuples(
        recommend.recommend_products(lines, queries.LAST_YEAR_CUTOFF, passes=2).drop(
            "score"
        )
    )
    assert recommendations[:3] == [
        ("guest", 1, "12000"),
        ("guest", 2, "12001"),
        ("small", 1, "11998"),
    ]
    assert [rank_no for _, rank_no, _ in recommendations[2:]] == list(range(1, 11))


def test_membership_score_includes_one_off_co_purchases(spark):
    orders = {"large": "abcx", "small": "ab", "once": "yz", "alone": "c"}
    members = [(order, item) for order in orders for item in orders[order]]
    members = spark.createDataFrame(members, "group string, item string")
    labels = spark.createDataFrame(
        zip("abcxyz", [1, 1, 1, 2, 3, 3]), "item string, label long"
    )
    actual = {
        row.item: row.evidence
        for row in recommend._score_membership(members, labels).collect()
    }
    repeat_score = 2 / 3 + 1 - 2 * 5 / 8
    one_off_score = 1 - 2 / 8
    expected = {
        "a": repeat_score,
        "b": repeat_score,
        "c": 2 / 3 - 5 / 8,
        "x": -1 / 8,
        "y": one_off_score,
        "z": one_off_score,
    }
    assert actual == pytest.approx(expected)


def test_forecast_beats_prior_year_mean_baseline(spark, large_sample):
    last_year = large_sample[
        large_sample.order_year_month.between("2023-07", "2024-06")
    ]
    means = (last_year.groupby(["region", "category"]).sales.sum() / 12).rename("mean")
    result = queries.revenue_forecast(spark, data_dir("sf0.1")).toArrow().to_pandas()
    result = result.join(means, ["region", "category"])
    errors = (
        result[["forecast_revenue", "mean"]]
        .sub(result.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast_revenue"] < errors["mean"]


def test_short_series_forecast_uses_only_data_before_cutoff(spark):
    june = {"order_date": "6/1/2024"}
    lines = [
        make_line(**june),
        make_line(**june, region="east", sales=-5.0),
        make_line(**LATER_ORDER_DATE, sales=900.0),
    ]
    lines += [make_line(**LATER_ORDER_DATE, region="south"), NULL_LINE]
    result = forecast.forecast_revenue(
        silver(spark, lines), date(2024, 7, 1), horizon_months=2
    )
    assert collect_sorted_tuples(result.drop("category")) == [
        ("EAST", "2024-07", 0, 0),
        ("EAST", "2024-08", 0, 0),
        ("WEST", "2024-07", 0, 100),
        ("WEST", "2024-08", 900, 100),
    ]


def test_sub_category_prediction_halves_majority_class_error(spark):
    result = (
        queries.sub_category_prediction(spark, data_dir("sf0.01")).toArrow().to_pandas()
    )
    labelled = result.dropna(subset="sub_category")
    assert result.predicted_sub_category.isin(labelled.sub_category).all()
    baseline_error = 1 - labelled.sub_category.value_counts(normalize=True).max()
    assert (
        labelled.predicted_sub_category != labelled.sub_category
    ).mean() <= baseline_error / 2


def test_sub_category_prediction_avoids_target_leakage(spark):
    training_examples = [("desk lamp", "lamps"), ("ink pen", "pens")] * 5
    examples = [*training_examples, ("LAMP deluxe unique", "pens"), ("???", None)]
    lines = [
        make_line(product_id=f"P{n}", product_name=name, sub_category=label)
        for n, (name, label) in enumerate(examples)
    ]
    products = product_master(silver(spark, lines))
    predicted = dict(
        catalogue.predict_sub_categories(products).drop("sub_category").collect()
    )
    assert (predicted["P10"], predicted["P11"]) == ("Lamps", "Pens")

    small_sample_result = catalogue.predict_sub_categories(
        product_master(silver(spark, lines[:9]))
    )
    assert (
        collect_sorted_tuples(small_sample_result, "predicted_sub_category")
        == [(None,)] * 9
    )


def test_injected_outliers_get_highest_anomaly_scores(spark):
    rng = random.Random(11)

    def make_order(order_id, price=50.0, units=None, margin=0.25, **overrides):
        units = units or rng.randint(1, 4)
        sales = price * units * rng.uniform(0.95, 1.05)
        return make_line(
            order_id=order_id,
            quantity=units,
            sales=sales,
            profit=sales * margin,
            **overrides,
        )

    outliers = [
        make_order("price", price=5000.0),
        make_order("quantity", units=900),
        make_order("discount", discount=0.9, margin=-0.45),
        make_order("margin", margin=-3),
        make_order("shipping", ship_date="6/1/2016"),
    ]
    lines = [*(make_order(f"O{n}") for n in range(300)), *outliers, NULL_LINE]
    scored = anomalies.score_orders(silver(spark, lines))
    ranked = collect_sorted_tuples(scored, "anomaly_score", "order_id", "main_reason")
    assert ranked[0] == (0, "blank", None)
    assert {row[1:] for row in ranked[-5:]} == {
        (name, name) for name in anomalies.MIN_SPREADS
    }


def test_discount_effect_controls_for_customer_segment(spark):
    """Ten discount points add one unit; firms confound this with deep discounts and bulk orders."""
    lines = [
        make_line(
            segment=segment,
            discount=tenths / 10,
            quantity=base_units + tenths,
            profit=-2.0 * tenths,
        )
        for segment, base_units, discount_levels in [
            ("home", 1, (0, 1, 2)),
            ("firm", 40, (4, 5, 6)),
        ]
        for tenths in discount_levels
    ]
    lines += [make_line(sub_category="undiscounted"), NULL_LINE]
    effects = discounts.demand_effect(silver(spark, lines)).orderBy("sub_category")
    general, undiscounted = effects.collect()
    assert (general.extra_units, general.extra_profit) == pytest.approx((1, -2))
    assert general.unadjusted_extra_units > 5
    assert undiscounted.extra_units is None


def test_flat_margin_has_no_break_even_discount(spark):
    falling = [make_line(discount=n / 10, profit=30.0 - 10 * n) for n in range(3)]
    flat = [
        make_line(discount=n / 10, profit=33.33, sub_category="flat") for n in range(7)
    ]
    fits = (
        discounts.break_even(silver(spark, falling + flat))
        .orderBy("sub_category")
        .collect()
    )
    assert (fits[0].slope, fits[0].r_squared, fits[0].break_even_discount) == (
        0,
        None,
        None,
    )
    assert math.isclose(fits[1].break_even_discount, 0.3)
