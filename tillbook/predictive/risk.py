"""Logistic regression models for loss-making order lines and customer churn."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from tillbook.analytics.customers import filter_dated_customer_lines
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.rows import drop_null_order_dates
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize, spool

# Smoothing for target encoding: the prior markup is weighted as this many additional lines.
_PRIOR_LINES = 3


def predict_losses(lines: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``loss_probability`` for lines on or after ``cutoff``, training on earlier lines.

    A line makes a loss when its discount and handling costs exceed the markup. Product,
    sub-category, ship mode and segment are target-encoded using the markups of earlier lines; all
    other features are known at order time.
    """
    output_columns = ("row_id", "order_id", "is_loss_making")
    categorical_columns = ("product_id", "sub_category", "ship_mode", "segment")
    is_training = col("order_date") < lit(cutoff)
    markup = col("profit_margin_pct") / 100 + col("discount")
    labelled_lines = spool(
        drop_null_order_dates(lines.filter("profit IS NOT NULL"))
        .withColumns(
            {
                "learned": is_training,
                "markup": when(is_training & (F.abs(markup) <= 1), markup),
            }
        )
        .select(
            *output_columns,
            *categorical_columns,
            "sales",
            "quantity",
            "discount",
            "learned",
            "markup",
        )
    )
    global_mean = labelled_lines.agg(zeroifnull(avg("markup"))).first()[0]
    markup_lookups = run_concurrently(
        lines.sparkSession,
        (
            partial(_markup_stats_lookup, labelled_lines, key)
            for key in categorical_columns
        ),
    )
    enriched = join_lookups(labelled_lines, *markup_lookups)

    encodings = {
        key: _target_encode_markup(key, lit(global_mean)) for key in categorical_columns
    }
    features = {
        **encodings,
        "product_id": _target_encode_markup("product_id", encodings["sub_category"])
        - encodings["sub_category"],
        "rate": expr("least(greatest(discount, 0D), 1D)"),
        "per_unit": 1 / greatest("quantity", lit(1)),
        "per_sales": 1 / (1 + greatest("sales", lit(0))),
    }
    probability = _fit_risk(enriched.filter("learned"), "is_loss_making", features)
    return enriched.filter("NOT learned").select(
        *output_columns, probability.alias("loss_probability")
    )


def predict_churn(lines: DataFrame, cutoff: date, horizon_months: int = 6) -> DataFrame:
    """Predict each customer's ``churn_probability``: no orders within the horizon from ``cutoff``.

    The model trains on customer snapshots at two earlier dates whose outcomes are known by the
    cutoff: one horizon before it (the most recent possible), and in the same season as the cutoff.
    The returned ``churned`` column is the actual outcome and is not used in the prediction.
    """
    seasonal_lag_months = -(-horizon_months // 12) * 12
    months_back = explode(lit(sorted({0, horizon_months, seasonal_lag_months})))
    as_of = add_months(lit(cutoff), -col("months_back"))
    age_days = datediff(as_of, "order_date")
    in_horizon = (age_days <= 0) & (
        col("order_date") < add_months(as_of, horizon_months)
    )
    snapshots = materialize(
        filter_dated_customer_lines(lines)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("months_back", months_back)
        .groupBy("customer_id", "months_back")
        .agg(
            F.min(when(age_days > 0, age_days)).cast("bigint").alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            count_if(age_days > 0).alias("visits"),
            count_if(age_days.between(1, 365)).alias("recent_visits"),
            (~bool_or(in_horizon)).alias("churned"),
        )
        .filter("visits > 0")
    )
    features = {
        "recency": log1p("recency_days"),
        "years_away": col("recency_days") / 365,
        "tenure": log1p("tenure_days"),
        "frequency": log("visits"),
        "recent_frequency": log1p("recent_visits"),
        "missed_visits": expr(
            "log1p(recency_days * visits / (tenure_days - recency_days + 90))"
        ),
        "other_season": (col("months_back") % 12 != 0).cast("double"),
    }
    probability = _fit_risk(snapshots.filter("months_back > 0"), "churned", features)
    return snapshots.filter("months_back = 0").select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


def _markup_stats_lookup(lines: DataFrame, key: str) -> Lookup:
    """Build a lookup of the sum and count of non-null markups for each value of ``key``."""
    aggregates = (
        F.sum("markup").alias(f"{key}_sum"),
        count("markup").alias(f"{key}_n"),
    )
    return Lookup(spool(lines.groupBy(key).agg(*aggregates)), [key])


def _target_encode_markup(key: str, prior: Column) -> Column:
    """Return the smoothed mean markup for a line's ``key``, or ``prior`` if it is null or unseen.

    Training lines use leave-one-out encoding to prevent target leakage.
    """
    leave_one_out_count = col(f"{key}_n") - isnotnull("markup").cast("int")
    leave_one_out_sum = col(f"{key}_sum") - zeroifnull("markup")
    return coalesce(
        (leave_one_out_sum + prior * _PRIOR_LINES)
        / (leave_one_out_count + _PRIOR_LINES),
        prior,
    )


def _fit_risk(
    training_data: DataFrame, label_column: str, features: Mapping[str, Column]
) -> Column:
    """Fit a logistic regression for ``label_column`` and return the probability as an expression.

    Falls back to the smoothed positive rate unless ``training_data`` contains both classes.
    """
    feature_array = array(*features.values()).alias("values")
    training_data = materialize(
        training_data.select(
            col(label_column).cast("double").alias("label"), feature_array
        )
    )
    positive_count, row_count = training_data.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))

    vectorized = training_data.withColumn("features", array_to_vector(col("values")))
    model = LogisticRegression(regParam=1 / row_count, maxIter=50).fit(vectorized)
    terms = zip(features.values(), model.coefficients.toArray().tolist())
    log_odds = model.intercept + sum(feature * weight for feature, weight in terms)
    return 1 / (1 + exp(-log_odds))
