"""Check reports that have no SQL equivalent against brute-force results and error bounds."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.support import by_sql, data_dir, make_line, silver, collect_sorted_tuples
from tillbook.analytics import baskets, network, orders, queries, sketches
from tillbook.sources.tables import create_small_dataframe


def create_basket_lines_df(spark, transactions):
    rows = [
        (f"O{n}", item)
        for n, items in enumerate(transactions)
        for item in [*items, *items, None]
    ]
    return create_small_dataframe(
        spark, rows, {"order_id": "string", "product_id": "string"}
    )


def assert_pagerank_matches_dense_reference(spark, iterations, **options):
    rng = random.Random(9)
    products = [f"P{n:03}" for n in range(150)]
    transactions = [rng.sample(products[5:], size) for size in [100, 70, 70, *[3] * 80]]
    transactions += [[product] for product in products]
    ranked_df = network.product_rank(
        create_basket_lines_df(spark, transactions), iterations, **options
    )

    incidence_matrix = np.array(
        [[product in items for product in products] for items in transactions], float
    )
    weights = incidence_matrix.T @ incidence_matrix
    np.fill_diagonal(weights, 0)
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.full(len(products), 1 / len(products))
    for _ in range(iterations):
        expected = 0.15 / len(products) + 0.85 * expected @ transition_matrix

    ids, degrees, scores = zip(*collect_sorted_tuples(ranked_df))
    assert list(ids) == products
    assert list(degrees) == list((weights > 0).sum(axis=1))
    assert scores == pytest.approx(expected, rel=1e-9)


def test_product_rank(spark):
    assert_pagerank_matches_dense_reference(spark, iterations=20)


@pytest.mark.usefixtures("no_broadcast")
def test_product_rank_with_large_baskets_and_broadcast_disabled(spark):
    assert_pagerank_matches_dense_reference(
        spark, iterations=2, largest_windowed_basket=50
    )


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(10)
    transactions = [rng.sample("abcdefghij", rng.randint(1, 6)) for _ in range(60)]
    transactions += ["abcdefg"] * 5 + ["abcdefghij"]
    itemset_counts = Counter(
        ",".join(itemset)
        for items in transactions
        for size in range(2, len(items) + 1)
        for itemset in combinations(sorted(items), size)
    )
    itemsets_df = baskets.frequent_baskets(
        create_basket_lines_df(spark, transactions), 2, Fraction(1, 11)
    )
    expected = sorted(
        (ids, count, count / 66) for ids, count in itemset_counts.items() if count >= 6
    )
    assert (
        collect_sorted_tuples(itemsets_df, "product_ids", "order_count", "support")
        == expected
    )


def test_audit_sample_is_stratified_and_deterministic(spark):
    lines = [make_line(order_id=f"A{n:04}") for n in range(1000)]
    lines += [
        make_line(order_id=f"B{n}", profit=-1.0, order_date=None) for n in range(30)
    ] * 2
    summary_df = orders.order_summary(silver(spark, lines))
    sample = collect_sorted_tuples(orders.audit_sample(summary_df))

    strata = Counter(row[1:] for row in sample)
    assert strata == {
        (2016, False, 1, 100, 25, 1000, 10): 100,
        (None, True, 2, 200, -2, 30, 1): 30,
    }
    assert 25 <= sum(order_id < "A0500" for order_id, *_ in sample) <= 75
    assert (
        collect_sorted_tuples(orders.audit_sample(summary_df.repartition(5))) == sample
    )
    assert collect_sorted_tuples(orders.audit_sample(summary_df, seed=1)) != sample


def test_distinct_counts_roll_up_from_stored_sketches(spark):
    lines_pdf = (
        by_sql("silver_lines", data_dir("sf0.01"))
        .to_pandas()
        .fillna({"region": "none"})
    )
    estimates = (
        queries.approx_distinct_rollup(spark, data_dir("sf0.01"))
        .fillna("none")
        .collect()
    )
    months = lines_pdf.order_year_month
    exact_counts = {
        key: (len(group), group.customer_id.nunique(), group.order_id.nunique())
        for periods in (months, months.str[:4], months.map(lambda _: "all"))
        for key, group in lines_pdf.groupby(["region", periods])
    }
    assert {(row.region, row.period) for row in estimates} == set(exact_counts)
    for region, period, line_count, *distinct_counts in estimates:
        assert line_count == exact_counts[region, period][0]
        assert distinct_counts == pytest.approx(
            exact_counts[region, period][1:], rel=0.05, abs=2
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    lines_df = spark.range(300_000).selectExpr(
        "'WEST' AS region",
        "current_date() AS order_date",
        "concat('2024-0', id % 2 + 1) AS order_year_month",
        "string(NULL) AS customer_id",
        "string(id div 2) AS order_id",
    )
    monthly_df = sketches.build_monthly_sketches(lines_df)
    assert monthly_df.agg(F.max(length("orders"))).first()[0] < 17_000
    overall = (
        sketches.roll_up_distinct_counts(monthly_df).where("period = 'all'").first()
    )
    assert overall.approx_customers == 0
    assert overall.approx_orders == pytest.approx(150_000, rel=0.03)


def test_margin_quantile_rank_error_is_within_one_percent(spark):
    rng = np.random.default_rng(12)
    groups = {
        (2024, "Lamps"): (30 - rng.lognormal(2, 2, 60_000)).round(2),
        (2024, None): np.array([5.0] * 99 + [-4000.0]),
        (None, None): np.array([1.5]),
    }
    rows = [
        (*key, margin) for key, margins in groups.items() for margin in [*margins, None]
    ]
    schema = {
        "order_year": "bigint",
        "sub_category": "string",
        "profit_margin_pct": "double",
    }
    quantiles = sketches.margin_quantiles(
        create_small_dataframe(spark, rows, schema)
    ).collect()
    assert len(quantiles) == len(groups) * len(sketches.PERCENTILES)
    for year, sub_category, percentile, line_count, margin in quantiles:
        margins = groups[year, sub_category]
        assert line_count == len(margins)
        assert margin in margins
        assert (margins < margin).sum() <= (percentile + 1) / 100 * line_count + 1
        assert (margins <= margin).sum() >= (percentile - 1) / 100 * line_count - 1


def test_finds_heavy_hitters_when_products_outnumber_counters(spark):
    product_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE hex(id) END"
    lines_df = spark.range(200_000).selectExpr(
        "string(NULL) AS region", f"{product_expr} AS product_id"
    )
    ((region, product_id, region_lines, estimate),) = collect_sorted_tuples(
        sketches.heavy_products(lines_df)
    )
    assert (region, product_id, region_lines) == (None, "heavy", 200_000)
    assert estimate == pytest.approx(2000, abs=0.005 * region_lines)
