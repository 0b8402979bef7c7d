"""Test surrogate key lookups for the star schema's fact table."""

import pytest
from pyspark.sql.functions import xxhash64

from tests.support import make_line, recorded_plans, silver, collect_sorted_tuples
from tillbook.plans import star


@pytest.mark.parametrize("clashing", [False, True])
def test_joins_on_string_columns_only_on_hash_collision(
    spark, warehouse, monkeypatch, clashing
):
    if clashing:
        monkeypatch.setattr(star, "fingerprint", lambda keys: xxhash64(keys[0]))
    names = list(enumerate(["Ada", None, "Ada", "Bo"]))
    lines = silver(
        spark, [make_line(row_id=n, customer_name=name) for n, name in names]
    )
    with recorded_plans() as plans:
        fact_df = star.build_star(warehouse, lines)
    assert ("_right_customer_name" in "".join(plans[spark])) == clashing
    joined_df = fact_df.join(warehouse.read("star.dim_customers"), "customer_key")
    assert collect_sorted_tuples(joined_df, "row_id", "customer_name") == names
