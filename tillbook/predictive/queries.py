"""Prediction queries over a data directory, each with the signature ``(spark, data_dir)``.

The cutoffs reserve the latest data as a holdout set, so predictions can be compared with actuals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.dimensions import product_master
from tillbook.predictive import (
    anomalies,
    catalogue,
    clusters,
    discounts,
    forecast,
    recommend,
    risk,
)
from tillbook.sources.extracts import read_cleaned_lines

LAST_YEAR_CUTOFF = date(2024, 1, 1)
LAST_HALF_YEAR_CUTOFF = date(2024, 7, 1)


def discount_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the break-even discount for each sub-category."""
    return discounts.break_even(read_cleaned_lines(spark, data_dir))


def discount_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of a ten-point discount increase on units and profit per order line."""
    return discounts.demand_effect(read_cleaned_lines(spark, data_dir))


def loss_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the loss probability of each line in the final year, training on earlier years."""
    return risk.predict_losses(read_cleaned_lines(spark, data_dir), LAST_YEAR_CUTOFF)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of placing no orders in the final six months."""
    return risk.predict_churn(
        read_cleaned_lines(spark, data_dir), LAST_HALF_YEAR_CUTOFF
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and monetary value."""
    return clusters.cluster_customers(read_cleaned_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, training on data before the final year."""
    return recommend.recommend_products(
        read_cleaned_lines(spark, data_dir), LAST_YEAR_CUTOFF
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly revenue by region and category for the final six months."""
    return forecast.forecast_revenue(
        read_cleaned_lines(spark, data_dir), LAST_HALF_YEAR_CUTOFF
    )


def sub_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's sub-category from its name."""
    return catalogue.predict_sub_categories(
        product_master(read_cleaned_lines(spark, data_dir))
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's anomaly score and its top contributing signal."""
    return anomalies.score_orders(read_cleaned_lines(spark, data_dir))
