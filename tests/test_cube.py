"""Tests for the cube's distinct counts and the size of its intermediate aggregations."""

import re

from pyspark.sql.functions import count_distinct, grouping_id

from tests.support import assert_same_rows, make_line, get_physical_plan, silver
from tillbook.analytics.revenue import CUBE_BITS, profitability_cube


def test_distinct_counts_are_exact_without_expanding_ids_per_grouping_set(spark):
    labels = [None, "", "-", "*", "1:A", "A"]
    rows = (
        make_line(
            order_id=f"O{n % 7}",
            customer_id=labels[n % 5],
            region=labels[n % 6],
            category=label,
        )
        for label in labels
        for n in range(20)
    )
    lines_df = silver(spark, rows)
    cube_df = profitability_cube(lines_df)
    grouping_keys = re.findall(r"keys=\[(.*?)\]", get_physical_plan(cube_df))
    assert not [
        keys for keys in grouping_keys if "id#" in keys and "rolled_up#" in keys
    ]
    expected_df = lines_df.cube(*CUBE_BITS).agg(
        grouping_id().alias("rolled_up"),
        count_distinct("order_id").alias("total_orders"),
        count_distinct("customer_id").alias("unique_customers"),
    )
    assert_same_rows(cube_df.select(expected_df.columns), expected_df)
