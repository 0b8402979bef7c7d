"""Tests for shuffle behavior during the initial load of incremental gold from silver."""

import re

import pytest

from tests.support import make_line, recorded_plans, silver, collect_sorted_tuples
from tillbook.plans.incremental import IncrementalGold
from tillbook.plans.lines import LineTable


@pytest.mark.usefixtures("no_broadcast")
def test_initial_load_avoids_per_order_partial_sums(spark, warehouse):
    LineTable(warehouse).replace(
        silver(spark, [make_line(order_id=order_id, sales=2.5) for order_id in "AAB"])
    )
    gold = IncrementalGold(warehouse, ["dim_customers"])
    with recorded_plans() as plans:
        gold.catch_up()
    assert not re.search(
        r"order_id#\d+\], functions=\[partial_sum", "".join(plans[spark])
    )
    assert collect_sorted_tuples(
        gold.read("dim_customers"), "total_orders", "lifetime_sales"
    ) == [(2, 7.5)]
