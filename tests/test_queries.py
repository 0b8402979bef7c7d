"""Test every named query on edge-case extracts, against reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_extracts import write_empty_extracts, write_edge_case_extracts
from tests.support import (
    assert_same_rows,
    by_sql,
    data_dir,
    get_physical_plan,
    recorded_plans,
)
from tillbook.check_sql import list_reference_sql_names
from tillbook.cli import QUERIES

# These queries also return a load timestamp, which the reference SQL cannot reproduce.
TIMESTAMPED_QUERIES = {
    "orders_cleaned": "silver_lines",
    "orders_cleaned_frame": "hand_kept_silver_lines",
    "silver_load": "gated_silver_lines",
}
REFERENCE_SQL_BY_QUERY = {
    name: name for name in list_reference_sql_names() if name in QUERIES
} | TIMESTAMPED_QUERIES

# The other queries have dedicated tests. Here, the listed column must be non-null for any input.
NON_NULL_COLUMNS = {
    "approx_distinct_rollup": "approx_customers",
    "approx_heavy_products": "approx_lines",
    "approx_margin_quantiles": "margin_pct",
    "audit_order_sample": "weight",
    "churn_prediction": "churn_probability",
    "csv_scan": None,
    "customer_clusters": "cluster_no",
    "discount_demand_effect": "avg_units",
    "load_timestamp": "order_id",
    "loss_prediction": "loss_probability",
    "order_anomaly_scores": "anomaly_score",
    "product_rank": "score",
    "product_recommendations": "score",
    "revenue_forecast": "forecast_revenue",
    "star_schema_build": "geography_key",
    "sub_category_prediction": "predicted_sub_category",
}

UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def run(spark, name, folder, earlier_plans=()):
    result = QUERIES[name](spark, folder).drop("loaded_at")
    plans = [*earlier_plans, get_physical_plan(result)]
    assert [node for node in UNSCALABLE_NODES if node in "".join(plans)] == []
    assert "CollectLimit" not in plans[-1]
    return result.toArrow()


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_edge_case_extracts(tmp_path_factory.mktemp("odd"))


@pytest.fixture(
    scope="module", params=["10MB", "-1"], ids=["broadcasts", "no broadcasts"]
)
def on_odd_rows(request, spark, odd_dir):
    """Run the selected queries concurrently, since a single small query leaves most cores idle.

    Disabling broadcast joins exercises the execution paths used on a cluster.
    """
    tests = [
        test for test in request.session.items if "on_odd_rows" in test.fixturenames
    ]
    selected_params = [test.callspec.params for test in tests]
    futures = {}
    with recorded_plans() as plans, ThreadPoolExecutor(6) as pool:
        for name in (
            params["name"]
            for params in selected_params
            if params["on_odd_rows"] == request.param
        ):
            session = spark.newSession()
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
            futures[name] = pool.submit(run, session, name, odd_dir, plans[session])
    return futures


@pytest.mark.parametrize("name", NON_NULL_COLUMNS)
def test_query_without_reference_sql_populates_required_column(on_odd_rows, name):
    rows = on_odd_rows[name].result()
    assert rows.num_rows > 0
    if column := NON_NULL_COLUMNS[name]:
        assert rows[column].to_pandas().notna().all()


@pytest.mark.parametrize("name", ["silver_load", "load_audit", "silver_reload_audit"])
def test_gated_load_matches_reference_sql_on_valid_rows(spark, name):
    expected = by_sql(REFERENCE_SQL_BY_QUERY[name], data_dir("sf0.001"))
    assert expected.num_rows > 0
    assert_same_rows(run(spark, name, data_dir("sf0.001")), expected)


@pytest.mark.parametrize("name", ["full_refresh", "refresh_restart", "quality_report"])
def test_report_matches_reference_sql_on_empty_input(spark, tmp_path, name):
    folder = write_empty_extracts(tmp_path)
    assert_same_rows(run(spark, name, folder), by_sql(name, folder))
