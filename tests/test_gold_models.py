"""Tests for the gold models, using five synthetic order lines with hand-calculated results."""

from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest

from tests.support import assert_same_rows, make_line, silver, collect_sorted_tuples
from tillbook.operators import dimensions, facts

JANUARY = {"order_date": "1/5/2016", "ship_date": "1/9/2016"}
FEBRUARY = {"order_date": "2/4/2016", "ship_date": "2/8/2016"}
TECH_PRODUCT = {"product_id": "P2", "category": "technology"}
EAST_CUSTOMER = {"customer_id": "C2", "region": "east"}


def make_sales_line(sales, quantity, discount, profit, **values):
    return make_line(
        sales=sales, quantity=quantity, discount=discount, profit=profit, **values
    )


LINES = [
    make_sales_line(100.0, 1, 0.0, 20.0, row_id=1, **JANUARY),
    make_sales_line(200.0, 2, 0.5, -50.0, row_id=2, **JANUARY, **TECH_PRODUCT),
    make_sales_line(100.0, 1, 0.2, -10.0, row_id=3, **JANUARY, **TECH_PRODUCT),
    make_sales_line(50.0, 3, 0.0, 5.0, row_id=4, order_id="O2", **FEBRUARY),
    make_sales_line(
        80.0, 1, 0.0, 40.0, row_id=5, order_id="O3", **FEBRUARY, **EAST_CUSTOMER
    ),
]


@pytest.fixture(scope="module")
def lines(spark):
    return silver(spark, LINES)


def with_dimensions(lines_df):
    return (
        lines_df,
        dimensions.dim_customers(lines_df),
        dimensions.dim_products(lines_df),
    )


def test_dim_customers(lines):
    assert collect_sorted_tuples(
        dimensions.dim_customers(lines).drop("customer_name", "segment")
    ) == [
        ("C1", 2, 450, -35, -1.25, 2, date(2016, 1, 5), date(2016, 2, 4), 30),
        ("C2", 1, 80, 40, 50, 0, date(2016, 2, 4), date(2016, 2, 4), 0),
    ]


def test_dim_products(lines):
    assert collect_sorted_tuples(
        dimensions.dim_products(lines).drop(*dimensions.PRODUCT_KEYS[1:])
    ) == [
        ("P1", 3, 76.67, 0, 26.67, 65, 0),
        ("P2", 1, 150, 0.35, -17.5, -60, 2),
    ]


def test_dim_geography(lines):
    geography_df = dimensions.dim_geography(lines).drop(
        "city", "state", "country", "postal_code"
    )
    assert collect_sorted_tuples(geography_df) == [
        ("EAST", 1, 1, 80, 40, 50),
        ("WEST", 2, 1, 450, -35, -1.25),
    ]


def test_fact_sales_includes_customer_order_count(lines):
    sales_df = facts.fact_sales(*with_dimensions(lines))
    assert collect_sorted_tuples(sales_df, "row_id", "customer_total_orders") == list(
        enumerate([2, 2, 2, 2, 1], 1)
    )


def test_fact_profitability(lines):
    profitability_df = facts.fact_profitability(
        facts.fact_sales(*with_dimensions(lines))
    )
    assert collect_sorted_tuples(
        profitability_df.drop("order_year", "sub_category", "segment", "shipping_speed")
    ) == [
        ("2016-01", "WEST", "Furniture", 1, 1, 100, 100, 20, 20, 0, 4, 0, 100),
        ("2016-01", "WEST", "Technology", 1, 3, 300, 180, -60, -17.5, 0.7, 4, 2, 400),
        ("2016-02", "EAST", "Furniture", 1, 1, 80, 80, 40, 50, 0, 4, 0, 80),
        ("2016-02", "WEST", "Furniture", 1, 3, 50, 50, 5, 10, 0, 4, 0, 450),
    ]


def test_range_frame_returns_month_end_total_for_every_row(lines):
    profitability_df = facts.fact_profitability(lines, frame="range").filter(
        "region = 'WEST'"
    )
    assert collect_sorted_tuples(profitability_df, "running_revenue_by_region") == [
        (400,),
        (400,),
        (450,),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_product_id_with_two_names_causes_join_fanout(spark):
    lines_df = silver(spark, [*LINES[:4], {**LINES[4], "product_name": "Table lamp"}])
    sales_df = facts.fact_sales(*with_dimensions(lines_df))
    assert tuple(sales_df.selectExpr("count(*)", "sum(sales)").first()) == (8, 760)
    weighted_df = facts.with_fanout_count(*with_dimensions(lines_df))
    assert_same_rows(
        facts.fact_profitability(weighted_df), facts.fact_profitability(sales_df)
    )


def test_rows_with_null_join_keys_are_retained_unmatched(spark):
    null_key_rows = [
        make_line(customer_id=None, product_id=None, customer_name=name)
        for name in "ab"
    ]
    sales_df = facts.fact_sales(*with_dimensions(silver(spark, null_key_rows)))
    assert collect_sorted_tuples(sales_df, "customer_total_orders") == [
        (None,),
        (None,),
    ]


def test_product_master_selects_most_frequent_value_per_attribute(spark):
    variants = [
        make_line(product_id="P1 ", product_name="B", category=None),
        make_line(product_name="A", category=None),
        make_line(product_name=None, category="tools"),
        make_line(product_id=" "),
    ]
    master_df = dimensions.product_master(silver(spark, variants))
    assert collect_sorted_tuples(master_df) == [("P1", "A", "Tools", "General", 3, 2)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_running_revenue_preserves_cents_beyond_double_precision(spark, partitions):
    monthly_amounts = [["1e15", "0.01"], ["0.02", "3e13"], ["-1e15"], ["-3e13", "0.04"]]
    rows = [
        make_line(order_date=f"{month}/1/2016", sales=float(amount))
        for month, amounts in enumerate(monthly_amounts, 1)
        for amount in amounts
    ]
    sales_df = silver(spark, rows).repartition(partitions)
    expected = [
        float(running_total)
        for running_total in accumulate(sum(map(Decimal, m)) for m in monthly_amounts)
    ]
    for df in (facts.fact_profitability(sales_df), facts.month_end_revenue(sales_df)):
        assert [
            row[1]
            for row in collect_sorted_tuples(df, "order_year_month", df.columns[-1])
        ] == expected
