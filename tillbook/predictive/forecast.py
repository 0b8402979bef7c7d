"""Forecast revenue as each series' recent level times a seasonal factor shared by all series."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, when

from tillbook.analytics.revenue import monthly_revenue
from tillbook.functions.money import exact_total
from tillbook.functions.periods import month_label, month_number
from tillbook.operators.rows import explode_records, filter_without_pushdown
from tillbook.sources.scratch import materialize


def forecast_revenue(
    lines: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Forecast revenue per region and category for up to a year from the ``cutoff`` month.

    Only earlier months are used for training. ``actual_revenue`` is the month's observed revenue.
    Seasonality is estimated from the sum of all series because individual series are too noisy.
    """
    cutoff_month = month_number(lit(cutoff))
    month_offset = col("ahead")
    revenue = col("revenue")
    valid_df = filter_without_pushdown(
        lines, "region IS NOT NULL AND category IS NOT NULL"
    )
    monthly_df = materialize(
        monthly_revenue(valid_df).withColumn("ahead", col("month") - cutoff_month)
    )
    history = dict(
        monthly_df.filter(month_offset < 0)
        .groupBy(month_offset)
        .agg(exact_total(revenue))
        .collect()
    )

    lookback_months = min(12, -min(history, default=-1))
    actuals = (
        exact_total(when(month_offset == n, revenue)) for n in range(horizon_months)
    )
    series_df = (
        monthly_df.groupBy("region", "category")
        .agg(
            F.min(month_offset).alias("first"),
            (
                exact_total(when(month_offset.between(-12, -1), revenue))
                / lookback_months
            ).alias("level"),
            array(*actuals).alias("actual"),
        )
        .filter("first < 0")
    )
    forecasts = (
        {
            "order_year_month": month_label(cutoff_month + n),
            "actual_revenue": col("actual")[n],
            "forecast_revenue": greatest(col("level"), lit(0))
            * _seasonal_growth_factor(history, n),
        }
        for n in range(horizon_months)
    )
    return series_df.select("region", "category", explode_records(forecasts))


def _seasonal_growth_factor(history: Mapping[int, float], month_offset: int) -> float:
    """Return the ratio of the target month's revenue to the baseline, pooled over prior years.

    Each year's baseline is the mean of the 12 months before the cutoff month in that year, so the
    ratio captures both seasonality and growth. Returns 1 with less than two full years of history.
    """
    full_years = -min(history, default=0) // 12
    target_total = sum(
        history.get(month_offset % 12 - 12 * lag, 0) for lag in range(1, full_years)
    )
    baseline_total = (
        sum(history.get(month, 0) for month in range(-12 * full_years, -12)) / 12
    )
    return max(target_total, 0) / baseline_total if baseline_total > 0 else 1.0
