"""Reports and predictions built from silver order lines and written to the ``reports`` layer."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tillbook.analytics import (
    baskets,
    customers,
    network,
    orders,
    products,
    revenue,
    sketches,
)
from tillbook.operators.dimensions import product_master
from tillbook.predictive import (
    anomalies,
    clusters,
    discounts,
    forecast,
    recommend,
    risk,
)
from tillbook.quality import audits, data_tests
from tillbook.sources.warehouse import Warehouse

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "profitability_cube": revenue.profitability_cube,
    "monthly_growth": revenue.monthly_growth,
    "daily_revenue_trend": revenue.daily_revenue_trend,
    "discount_band_profit": revenue.discount_band_profit,
    "revenue_bridge": revenue.revenue_bridge,
    "state_profit_ranking": revenue.state_profit_ranking,
    "product_master": product_master,
    "product_leaders": products.product_leaders,
    "product_abc": products.product_abc,
    "product_affinity": baskets.product_affinity,
    "frequent_baskets": baskets.frequent_baskets,
    "product_rank": network.product_rank,
    "customer_rfm": customers.customer_rfm,
    "cohort_retention": customers.cohort_retention,
    "customer_lifecycle": customers.customer_lifecycle,
    "active_customers_rolling": customers.active_customers_rolling,
    "repurchase_intervals": customers.repurchase_intervals,
    "customer_history": customers.customer_history,
    "customer_identity_groups": customers.customer_identity_groups,
    "customer_clusters": clusters.cluster_customers,
    "order_summary": orders.order_summary,
    "shipping_performance": orders.shipping_performance,
    "open_order_backlog": orders.open_order_backlog,
    "approx_margin_quantiles": sketches.margin_quantiles,
    "approx_heavy_products": sketches.heavy_products,
    "discount_break_even": discounts.break_even,
    "discount_demand_effect": discounts.demand_effect,
    "order_anomaly_scores": anomalies.score_orders,
    "check_margin_range": data_tests.margin_failures,
    "order_header_conflicts": audits.order_header_conflicts,
    "unit_price_outliers": audits.unit_price_outliers,
    "postal_code_variants": audits.postal_code_variants,
    "join_fanout_audit": audits.join_fanout,
}

# These models train on order lines before a cutoff date and predict the period after it.
PREDICTIONS: dict[str, Callable[[DataFrame, date], DataFrame]] = {
    "loss_prediction": risk.predict_losses,
    "churn_prediction": risk.predict_churn,
    "product_recommendations": recommend.recommend_products,
    "revenue_forecast": forecast.forecast_revenue,
}


def store_report(
    warehouse: Warehouse, name: str, lines: DataFrame, cutoff: date
) -> DataFrame:
    """Rebuild ``reports.<name>`` from silver ``lines`` and return the stored table."""
    report_df = (
        PREDICTIONS[name](lines, cutoff)
        if name in PREDICTIONS
        else REPORTS[name](lines)
    )
    return warehouse.store(f"reports.{name}", report_df)
