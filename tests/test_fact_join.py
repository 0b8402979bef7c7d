"""Tests for joining order lines to a customer dimension that is too large to broadcast."""

import pytest

from tests.support import make_line, get_physical_plan, silver, collect_sorted_tuples
from tillbook.operators import dimensions, facts, joins


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("fits_a_task", [True, False])
def test_uses_sort_merge_join_only_when_customers_exceed_hash_join_limit(
    spark, monkeypatch, fits_a_task
):
    if not fits_a_task:
        monkeypatch.setattr(joins, "_MOST_HASHED_BYTES_PER_TASK", 0)
    lines_df = silver(
        spark,
        [make_line(order_id="A"), make_line(order_id="B"), make_line(customer_id=None)],
    )
    joined_df = joins.join_lookups(
        lines_df, facts.build_customer_lookup(dimensions.dim_customers(lines_df))
    )
    assert ("SortMergeJoin" not in get_physical_plan(joined_df)) == fits_a_task
    assert collect_sorted_tuples(joined_df, "customer_total_orders") == [
        (None,),
        (2,),
        (2,),
    ]
