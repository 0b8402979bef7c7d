"""Tests that incremental merges match a full rebuild despite reordering, replays and interruptions."""

import random
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    make_change,
    create_changes_df,
    make_line,
    reopen_warehouse,
    silver,
    collect_sorted_tuples,
)
from tillbook.operators import facts
from tillbook.operators.dimensions import DIMENSIONS
from tillbook.plans.incremental import IncrementalGold
from tillbook.plans.lines import LineTable

INITIAL_LINES = [
    make_line(row_id=1),
    make_line(row_id=1),
    make_line(row_id=2, order_id="O2", customer_id="C2", order_date="2/1/2016"),
    make_line(row_id=3, customer_id=None, postal_code=None),
    make_line(row_id=None, order_date="12/1/2015", product_id="P2"),
]

CORRECTED_LINE = make_line(row_id=1, order_date="3/1/2016", customer_id="C3")
RENAMED_PRODUCT_LINE = make_line(row_id=4, product_id="P2", product_name="Renamed lamp")

NEWER_CHANGES = [
    make_change(11, "update", 5, **CORRECTED_LINE),
    make_change(12, "delete", 5, row_id=2),
    make_change(13, "update", 5, row_id=3, order_id=None),
    make_change(14, "insert", 5, **RENAMED_PRODUCT_LINE),
    make_change(15, "delete", 5, row_id=99),
]
STALE_CHANGES = [
    make_change(10, "update", 5, row_id=1, sales=1.0),
    make_change(20, "update", 4, row_id=2),
    make_change(21, "insert", 4, row_id=99),
]

EXPECTED_LINES = [INITIAL_LINES[-1], CORRECTED_LINE, RENAMED_PRODUCT_LINE]


@pytest.mark.parametrize(
    "batches",
    [
        [STALE_CHANGES, NEWER_CHANGES],
        [NEWER_CHANGES * 2, STALE_CHANGES, [], NEWER_CHANGES],
    ],
    ids=["in order", "late and twice"],
)
def test_merge_keeps_latest_change_regardless_of_arrival_order(
    spark, warehouse, batches
):
    LineTable(warehouse).replace(silver(spark, INITIAL_LINES))
    line_table = LineTable(reopen_warehouse(warehouse))
    for batch in batches:
        line_table.merge(create_changes_df(spark, batch))
    assert_same_rows(
        line_table.read().drop("loaded_at"),
        silver(spark, EXPECTED_LINES).drop("loaded_at"),
    )


def test_merge_into_empty_table(spark, warehouse):
    line_table = LineTable(warehouse)
    line_table.replace(silver(spark, []))
    line_table.merge(create_changes_df(spark, NEWER_CHANGES))
    assert collect_sorted_tuples(line_table.read(), "row_id") == [(1,), (4,)]


def stop(*_):
    raise KeyboardInterrupt


def assert_matches_full_rebuild(gold, lines_df):
    expected_tables = {name: build(lines_df) for name, build in DIMENSIONS.items()}
    sales_df = facts.fact_sales(
        lines_df, expected_tables["dim_customers"], expected_tables["dim_products"]
    )
    expected_tables |= {
        "fact_sales": sales_df,
        "fact_profitability": facts.fact_profitability(sales_df),
    }
    for name, expected_df in expected_tables.items():
        assert_same_rows(gold.read(name), expected_df)
        assert gold.read(name).dtypes == expected_df.dtypes


def test_interrupted_merge_is_recovered_by_next_merge(spark, warehouse, monkeypatch):
    interrupted_table = LineTable(warehouse)
    interrupted_table.replace(silver(spark, INITIAL_LINES))
    unaffected_files = set(Path(warehouse.root).rglob("*=2015-12/*.parquet"))
    monkeypatch.setattr(interrupted_table.table, "append", stop)
    with pytest.raises(KeyboardInterrupt):
        interrupted_table.merge(create_changes_df(spark, NEWER_CHANGES))

    line_table = LineTable(reopen_warehouse(warehouse))
    line_table.merge(create_changes_df(spark, STALE_CHANGES))
    assert_same_rows(
        line_table.read().drop("loaded_at"),
        silver(spark, EXPECTED_LINES).drop("loaded_at"),
    )
    assert unaffected_files and all(path.exists() for path in unaffected_files)


def test_retrying_interrupted_append_does_not_duplicate_rows(
    spark, warehouse, monkeypatch
):
    interrupted_table = LineTable(warehouse)
    interrupted_table.replace(silver(spark, [make_line()]))
    original_append = interrupted_table.table.append
    monkeypatch.setattr(
        interrupted_table.table, "append", lambda df: stop(original_append(df))
    )
    with pytest.raises(KeyboardInterrupt):
        interrupted_table.append_once(silver(spark, [make_line()]), "monday")

    line_table = LineTable(reopen_warehouse(warehouse))
    for _ in range(2):
        line_table.append_once(silver(spark, [make_line()]), "monday")
    assert line_table.read().count() == 2


def test_gold_matches_full_rebuild_after_retrying_interrupted_merge(
    spark, warehouse, monkeypatch
):
    interrupted_gold = IncrementalGold(warehouse)
    assert not interrupted_gold.exists()
    interrupted_gold.lines.replace(silver(spark, INITIAL_LINES))
    interrupted_gold.catch_up()
    monkeypatch.setattr(interrupted_gold.tables["dim_geography"], "write", stop)
    with pytest.raises(KeyboardInterrupt):
        interrupted_gold.merge(create_changes_df(spark, NEWER_CHANGES + STALE_CHANGES))

    gold = IncrementalGold(reopen_warehouse(warehouse))
    assert gold.exists()
    gold.merge(create_changes_df(spark, NEWER_CHANGES + STALE_CHANGES))
    assert_matches_full_rebuild(gold, silver(spark, EXPECTED_LINES))


def test_gold_matches_full_rebuild_after_random_batches(spark, warehouse):
    rng = random.Random(3)
    values_by_column = {
        "order_id": ["O1", "O2", "O3", "O4"],
        "order_date": ["1/8/2016", "1/9/2016", "2/1/2016", None],
        "customer_id": ["C1", "C2", "C3", None],
        "customer_name": ["a", "a", "a", "b"],
        "product_id": ["P1", "P2", "P3", None],
        "product_name": ["a", "a", "a", "b"],
        "postal_code": ["1", "2"],
        "sales": [None, 0.0, 12.345, 100.0],
        "quantity": [None, 3],
        "profit": [None, -1.005, 7.0],
    }

    def make_random_line(row_id):
        return make_line(
            row_id=row_id,
            **{name: rng.choice(values) for name, values in values_by_column.items()},
        )

    gold = IncrementalGold(warehouse)
    gold.lines.replace(silver(spark, map(make_random_line, range(12))))
    gold.catch_up()
    for batch in range(2):
        operations = enumerate(rng.choices(["update", "delete"], k=8), 8 * batch)
        gold.merge(
            create_changes_df(
                spark,
                [
                    make_change(n, op, n, **make_random_line(rng.randrange(14)))
                    for n, op in operations
                ],
            )
        )
    assert_matches_full_rebuild(gold, gold.lines.read())


def test_new_order_does_not_reaggregate_customer_history(spark, warehouse, monkeypatch):
    gold = IncrementalGold(warehouse)
    gold.lines.replace(
        silver(spark, [make_line(row_id=n, order_id=f"O{n}") for n in range(200)])
    )
    gold.catch_up()
    row_counts, original_update = [], gold._update

    def update_spy(name, entries_df, *args):
        row_counts.append(entries_df.count())
        original_update(name, entries_df, *args)

    monkeypatch.setattr(gold, "_update", update_spy)
    gold.merge(
        create_changes_df(
            spark, [make_change(1, "insert", 0, row_id=200, order_id="new")]
        )
    )
    assert row_counts == [2] * 4
    assert collect_sorted_tuples(
        gold.read("dim_customers"), "total_orders", "lifetime_sales"
    ) == [(201, 20100)]
