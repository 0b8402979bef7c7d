"""Tests for the silver loads and the star schema."""

from pathlib import Path

import pytest

from tests.support import (
    bronze,
    create_manual_entry_df,
    make_line,
    reopen_warehouse,
    silver,
    collect_sorted_tuples,
)
from tillbook.operators.dimensions import DIMENSION_KEYS
from tillbook.plans import star
from tillbook.plans.silver import (
    QUARANTINE_TABLE,
    Backfill,
    SilverLoad,
    backfill_months,
    load_silver,
    load_with_quarantine,
)
from tillbook.quality.gates import GateError
from tillbook.schemas import SILVER
from tillbook.sources.warehouse import SILVER_TABLE, SILVER_VIEW


def test_load_reports_row_counts_and_overwrites_table(spark, warehouse):
    bronze_df = bronze(spark, [make_line(), make_line(), make_line(order_id=None)])
    for target_warehouse in (warehouse, reopen_warehouse(warehouse)):
        assert load_silver(target_warehouse, bronze_df, minimum_rows=1) == SilverLoad(
            3, 1, 2, ()
        )
        assert target_warehouse.published(SILVER_VIEW).count() == 2
        assert target_warehouse.published(SILVER_VIEW).dtypes == list(SILVER.items())


def test_rejected_load_reports_all_failed_checks_and_preserves_table(spark, warehouse):
    load_silver(warehouse, bronze(spark, [make_line(row_id=7)]), minimum_rows=0)
    with pytest.raises(
        GateError, match="no_negative_quantity, row_count_above_minimum"
    ):
        load_silver(warehouse, bronze(spark, [make_line(quantity=0)]))
    assert collect_sorted_tuples(warehouse.read(SILVER_TABLE), "row_id") == [(7,)]


def test_quarantine_preserves_raw_values_and_is_overwritten_on_rerun(spark, warehouse):
    load_with_quarantine(
        warehouse,
        create_manual_entry_df(spark, [make_line(), make_line(row_id=2, sales="$5")]),
    )
    assert collect_sorted_tuples(warehouse.read(SILVER_TABLE), "row_id") == [(1,)]
    quarantined = collect_sorted_tuples(
        warehouse.read(QUARANTINE_TABLE), "source.sales", "failed_checks"
    )
    assert quarantined == [("$5", "no_negative_sales")]

    load_with_quarantine(
        warehouse, create_manual_entry_df(spark, [make_line(row_id=3)])
    )
    assert collect_sorted_tuples(warehouse.read(SILVER_TABLE), "row_id") == [(3,)]
    assert warehouse.read(QUARANTINE_TABLE).isEmpty()


def test_backfill_overwrites_only_restated_month_partitions(spark, warehouse):
    existing_rows = [
        make_line(row_id=n, order_date=d)
        for n, d in enumerate(["1/8/2016", "2/8/2016", None])
    ]
    warehouse.store(SILVER_TABLE, silver(spark, existing_rows))
    original_files = set(Path(warehouse.root).rglob("*.parquet"))

    restated_df = bronze(
        spark, [make_line(row_id=9), make_line(row_id=9), make_line(order_date="?")]
    )
    for _ in range(2):
        assert backfill_months(warehouse, restated_df) == Backfill(["2016-01"], 2, 1)
    assert collect_sorted_tuples(warehouse.published(SILVER_TABLE), "row_id") == [
        (1,),
        (2,),
        (9,),
        (9,),
    ]
    overwritten_partitions = {
        path.parent.name for path in original_files if not path.exists()
    }
    assert overwritten_partitions == {"order_year_month=2016-01"}


@pytest.mark.usefixtures("no_broadcast")
def test_surrogate_keys_resolve_to_matching_dimension_rows(spark, warehouse):
    variants = [
        {},
        {},
        {"customer_name": "b"},
        {"customer_id": None},
        {"product_name": None},
    ]
    variants += [{"postal_code": None}, {"postal_code": ""}]
    lines_df = silver(
        spark, [make_line(row_id=n, **values) for n, values in enumerate(variants)]
    )
    fact_df = star.build_star(warehouse, lines_df)
    for name, key in star.SURROGATE_KEYS.items():
        joined_df = fact_df.join(warehouse.read(f"star.{name}"), key)
        columns = ("row_id", *DIMENSION_KEYS[name])
        assert collect_sorted_tuples(joined_df, *columns) == collect_sorted_tuples(
            lines_df, *columns
        )

    products_table = warehouse.table("star.dim_products")
    products_table.replace(products_table.read().filter("product_name IS NOT NULL"))
    broken_keys_df = star.find_broken_keys(warehouse)
    assert collect_sorted_tuples(
        broken_keys_df, "dimension", "fact_rows", "dimension_rows"
    ) == [("dim_products", 1, 0)]
