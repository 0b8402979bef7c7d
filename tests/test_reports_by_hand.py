"""Test the reports on five synthetic order lines against hand-calculated results."""

from datetime import date

import pytest

from tests.support import (
    make_change,
    create_changes_df,
    make_line,
    silver,
    collect_sorted_tuples,
)
from tillbook.analytics import customers, orders, products, revenue
from tillbook.quality.audits import feed_lateness

_COLUMNS = (
    "order_id order_date ship_date customer_id product_id quantity sales profit".split()
)
_SALES_ROWS = [
    ("O1", "12/30/2015", "1/2/2016", "A", "P1", 2, 100.0, 10.0),
    ("O1", "12/30/2015", "12/31/2015", "A", "P2", 1, 20.0, -5.0),
    ("O2", "1/1/2016", "1/3/2016", "A", "P1", 3, 180.0, 30.0),
    ("O3", "1/1/2016", "1/1/2016", "B", "P3", 1, 60.0, 5.0),
    ("O4", "3/1/2016", None, "A", "P1", 1, 40.0, 0.0),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        make_line(row_id=n, **dict(zip(_COLUMNS, values)))
        for n, values in enumerate(_SALES_ROWS, 1)
    ]
    rows[2]["segment"] = "corporate"
    return silver(spark, rows)


def test_profitability_cube(lines):
    cube = revenue.profitability_cube(lines).filter("rolled_up IN (7, 15)")
    columns = ("total_orders", "unique_customers", "revenue", "profit", "loss_lines")
    assert collect_sorted_tuples(cube, "order_year", *columns) == [
        (None, 4, 2, 400, 40, 1),
        (2015, 1, 1, 120, 5, 1),
        (2016, 3, 2, 280, 35, 0),
    ]


def test_backlog_keeps_cent_precision_after_large_line_ships(spark):
    shipments = [("1/2/2016", 1e15), ("1/4/2016", 0.01), ("1/5/2016", None)]
    rows = [
        make_line(order_date="1/1/2016", ship_date=ship_date, sales=sales)
        for ship_date, sales in shipments
    ]
    backlog = collect_sorted_tuples(
        orders.open_order_backlog(silver(spark, rows)), "report_date", "open_sales"
    )
    assert [sales for _, sales in backlog] == [1e15, 0.01, 0.01, 0]


def test_cumulative_shares_keep_cent_precision_with_large_revenue(spark):
    rows = [
        make_line(product_id=f"P{n}", sales=0.01 if n else 1e15) for n in range(101)
    ]
    shares = dict(
        collect_sorted_tuples(
            products.product_abc(silver(spark, rows)), "rank_no", "cumulative_share"
        )
    )
    assert shares == {
        n + 1: float(10**17 + n) / float(10**17 + 100) for n in range(101)
    }


def test_monthly_growth_has_no_prior_month_after_gap(lines):
    columns = (
        "order_year_month",
        "revenue",
        "prior_month_revenue",
        "mom_pct",
        "ytd_revenue",
    )
    assert collect_sorted_tuples(revenue.monthly_growth(lines), *columns) == [
        ("2015-12", 120, None, None, 120),
        ("2016-01", 240, 120, 100, 240),
        ("2016-03", 40, None, None, 280),
    ]


def test_daily_trend_zero_fills_days_without_sales(lines):
    days = collect_sorted_tuples(
        revenue.daily_revenue_trend(lines), "report_date", "revenue", "avg_7d"
    )
    assert len(days) == 63
    assert [day[1:] for day in days[:4]] == [(120, 120), (0, 60), (240, 120), (0, 90)]
    assert days[-1] == (date(2016, 3, 1), 40, pytest.approx(40 / 7))


def test_revenue_bridge(lines):
    assert collect_sorted_tuples(revenue.revenue_bridge(lines)) == [
        ("General", 2016, 120, 280, 100, 20, 60, -20)
    ]


def test_restatements_ignore_superseded_change(spark, lines):
    changes = [
        make_change(1, "update", 2, row_id=2, order_date="1/5/2016", sales=25.0),
        make_change(2, "delete", 30, row_id=5),
        make_change(3, "update", 1, delay=60, row_id=2, sales=999.0),
    ]
    assert collect_sorted_tuples(
        revenue.revenue_restatements(lines, create_changes_df(spark, changes))
    ) == [
        (date(2025, 1, 1), "2015-12", 1, 100, -1, -20),
        (date(2025, 1, 1), "2016-01", 3, 265, 1, 25),
        (date(2025, 1, 2), "2016-03", 0, 0, -1, -40),
    ]


def test_product_starting_at_abc_threshold_falls_into_next_class(lines):
    assert collect_sorted_tuples(products.product_abc(lines)) == [
        ("P1", 320, 1, 0.8, "A"),
        ("P2", 20, 3, 1, "C"),
        ("P3", 60, 2, 0.95, "B"),
    ]


def test_customer_rfm(lines):
    assert collect_sorted_tuples(customers.customer_rfm(lines)) == [
        ("A", 0, 3, 340, 3, 3, 3),
        ("B", 60, 1, 60, 1, 1, 1),
    ]


def test_cohort_retention_extends_to_last_month(lines):
    columns = ("cohort_month", "months_since", "retention", "cumulative_revenue")
    assert collect_sorted_tuples(customers.cohort_retention(lines), *columns) == [
        ("2015-12", 0, 1, 120),
        ("2015-12", 1, 1, 300),
        ("2015-12", 2, 0, 300),
        ("2015-12", 3, 1, 340),
        ("2016-01", 0, 1, 60),
        ("2016-01", 1, 0, 60),
        ("2016-01", 2, 0, 60),
    ]


def test_customer_lifecycle(lines):
    assert collect_sorted_tuples(customers.customer_lifecycle(lines)) == [
        ("2015-12", 1, 1, 0, 0, 0),
        ("2016-01", 2, 1, 1, 0, 0),
        ("2016-02", 0, 0, 0, 0, 2),
        ("2016-03", 1, 0, 0, 1, 0),
    ]


def test_reverting_to_earlier_segment_creates_new_scd2_version(lines):
    columns = (
        "customer_id",
        "version_no",
        "segment",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert collect_sorted_tuples(customers.customer_history(lines), *columns) == [
        ("A", 1, "Consumer", date(2015, 12, 30), date(2016, 1, 1), False),
        ("A", 2, "Corporate", date(2016, 1, 1), date(2016, 3, 1), False),
        ("A", 3, "Consumer", date(2016, 3, 1), None, True),
        ("B", 1, "Consumer", date(2016, 1, 1), None, True),
    ]


def test_open_order_backlog(lines):
    assert collect_sorted_tuples(orders.open_order_backlog(lines).drop("region")) == [
        (date(2015, 12, 30), 2, 1, 120, 0),
        (date(2015, 12, 31), 1, 1, 100, 1),
        (date(2016, 1, 1), 2, 2, 280, 2),
        (date(2016, 1, 2), 1, 1, 180, 1),
    ]


def test_shipping_performance(lines):
    assert collect_sorted_tuples(
        orders.shipping_performance(lines).drop("region", "ship_mode")
    ) == [
        (2015, 2, 0, 2, 1, 3, 3, 0),
        (2016, 2, 1, 1, 0, 2, 2, 0),
    ]


def test_feed_lateness_counts_redelivered_change_once(spark):
    late = make_change(2, "insert", 0, delay=1.5)
    changes = [
        make_change(1, "insert", 0, delay=1),
        late,
        late,
        make_change(3, "insert", 0, delay=30),
    ]
    assert collect_sorted_tuples(feed_lateness(create_changes_df(spark, changes))) == [
        (date(2025, 1, 1), 2, 1, 1, 0, 1.5),
        (date(2025, 1, 2), 1, 0, 1, 1, 30),
    ]
