from datetime import UTC, date, datetime

import pytest

from tests.support import (
    bronze,
    data_dir,
    create_manual_entry_df,
    make_line,
    get_physical_plan,
    collect_sorted_tuples,
)
from tillbook.operators import rule_queries
from tillbook.operators.cleaning import PROFILES, cast_columns, clean_orders
from tillbook.schemas import SILVER
from tillbook.sources import extracts


def clean_single_line(spark, profile, **values):
    return clean_orders(bronze(spark, [make_line(**values)]), profile).first()


@pytest.mark.parametrize("profile", PROFILES)
def test_cleans_valid_line(spark, profile):
    cleaned_df = clean_orders(
        bronze(spark, [make_line(city="\tsalem\xa0"), make_line(order_id=None)]),
        profile,
    )
    assert cleaned_df.dtypes == list(SILVER.items())
    (row,) = cleaned_df.collect()
    assert (row.order_date, row.order_year_month) == (date(2016, 1, 8), "2016-01")
    assert (row.city, row.region, row.ship_mode) == ("Salem", "WEST", "Second Class")
    assert (row.profit_margin_pct, row.discounted_sales, row.is_loss_making) == (
        25.0,
        80.0,
        False,
    )


@pytest.mark.parametrize(
    ("values", "column", "by_sql", "by_frame"),
    [
        ({"sales": 0.125}, "sales", 0.13, 0.12),
        ({"sales": 0.0}, "profit_margin_pct", None, None),
        ({"sales": 1.004, "profit": 0.5}, "profit_margin_pct", 49.8, 50.0),
        ({"profit": -0.004}, "is_loss_making", True, False),
        ({"profit": None}, "is_loss_making", False, False),
        (
            {"customer_name": "o'brien-smith"},
            "customer_name",
            "O'brien-Smith",
            "O'Brien-Smith",
        ),
        ({"product_name": "3m USB hub "}, "product_name", "3m USB hub", "3M Usb Hub"),
        ({"order_id": " O1 "}, "order_id", " O1 ", "O1"),
        ({"postal_code": " 05401"}, "postal_code", " 05401", " 05401"),
        ({"order_date": "2016-01-08"}, "order_date", None, date(2016, 1, 8)),
    ],
)
def test_cleaning_rules_per_profile(spark, values, column, by_sql, by_frame):
    assert clean_single_line(spark, "sql", **values)[column] == by_sql
    assert clean_single_line(spark, "frame", **values)[column] == by_frame


def test_shipping_speed_classes(spark):
    lines = [
        make_line(ship_date=f"1/{8 + days}/2016") for days in (-1, 0, 1, 2, 3, 5, 6)
    ]
    cleaned_df = clean_orders(bronze(spark, [*lines, make_line(ship_date=None)]))
    assert collect_sorted_tuples(cleaned_df, "days_to_ship", "shipping_speed") == [
        (None, "Slow"),
        (-1, "Fast"),
        (0, "Same Day"),
        (1, "Fast"),
        (2, "Fast"),
        (3, "Standard"),
        (5, "Standard"),
        (6, "Slow"),
    ]


def test_load_timestamp_is_constant_within_a_run(spark):
    timestamped_df = rule_queries.load_timestamp(spark, data_dir("sf0.001"))
    (row,) = timestamped_df.select("loaded_at").distinct().collect()
    assert row.loaded_at is not None


def test_load_timestamp_can_be_overridden(spark):
    loaded_at = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)
    cleaned_df = clean_orders(bronze(spark, [make_line()]), loaded_at=loaded_at)
    assert cleaned_df.first().loaded_at.astimezone(UTC) == loaded_at


def test_bad_columns_lists_failed_casts_but_not_null_inputs(spark):
    lines_df = create_manual_entry_df(
        spark, [make_line(profit="$5", order_date="TBD", sales=None, quantity="2.5")]
    )
    row = cast_columns(lines_df).first()
    assert (row.quantity, row.sales, row.bad_columns) == (2, None, "order_date,profit")


def test_cleaning_avoids_shuffle_and_prunes_columns(spark):
    plan = get_physical_plan(
        extracts.read_cleaned_lines(spark, data_dir("sf0.001")).select("region")
    )
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    assert "ReadSchema: struct<order_id:string,region:string>" in plan
