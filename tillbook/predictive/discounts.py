"""Estimate discount effects on margin and demand using single-pass least squares regression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillbook.functions.money import to_cents, to_minor_units
from tillbook.operators.cleaning import DECIMAL_PLACES
from tillbook.quality.data_tests import MARGIN_LIMIT

# Fixed effects that control for seasonality, geography and customer segment.
CONTROLS = ("order_month", "region", "segment")

# Effects are reported per ten percentage points of discount.
DISCOUNT_STEP = 0.1


def break_even(lines: DataFrame) -> DataFrame:
    """Regress margin on discount per sub-category and find the discount at which margin is zero.

    The slope is computed from exact integer sums, so rounding error cannot turn a zero slope into
    a spurious, extreme break-even point.
    """
    valid_df = lines.filter(
        f"discount BETWEEN 0 AND 1 AND abs(profit_margin_pct) <= {MARGIN_LIMIT}"
    )
    x_scale = 10 ** DECIMAL_PLACES["discount"]
    y_scale = 100
    x = to_minor_units("discount", DECIMAL_PLACES["discount"]).cast("int")
    y = to_cents("profit_margin_pct")
    discount_stats_df = valid_df.groupBy("sub_category", x.alias("x")).agg(
        count("*").cast("decimal(19)").alias("n"),
        F.sum(y.cast("bigint")).cast("decimal(19)").alias("y"),
        F.sum(y * y).alias("yy"),
        F.min(y).alias("least_y"),
        F.max(y).alias("greatest_y"),
    )
    moments_df = discount_stats_df.groupBy("sub_category").agg(
        expr("bigint(sum(n)) AS line_count"),
        expr(f"double(sum(x * n)) / double(sum(n)) / {x_scale} AS mean_x"),
        expr(f"double(sum(y)) / double(sum(n)) / {y_scale} AS mean_y"),
        expr("double(sum(n) * sum(x * x * n) - sum(x * n) * sum(x * n)) AS xx"),
        expr("double(sum(n) * sum(x * y) - sum(x * n) * sum(y)) AS xy"),
        expr(
            "if(min(least_y) < max(greatest_y), sum(n) * sum(yy) - sum(y) * sum(y), 0) AS yy"
        ),
    )
    slope = try_divide("xy", "xx") * (x_scale / y_scale)
    intercept = col("mean_y") - slope * col("mean_x")
    return moments_df.select(
        "sub_category",
        "line_count",
        intercept.alias("intercept"),
        slope.alias("slope"),
        expr("try_divide(xy * xy, xx * yy) AS r_squared"),
        when(slope < 0, -intercept / slope).alias("break_even_discount"),
    )


def demand_effect(lines: DataFrame, controls: Sequence[str] = CONTROLS) -> DataFrame:
    """Estimate how ten more points of discount change units and profit per line, by sub-category.

    Season, region and segment are confounders: they affect both discount levels and demand. This
    fixed-effects regression therefore uses only variation within groups defined by ``controls``.
    ``unadjusted_extra_units`` omits the controls to show their impact. Additional orders generated
    by a discount cannot be measured from order lines.
    """
    valid_df = lines.filter(
        "discount BETWEEN 0 AND 1 AND quantity > 0 AND profit IS NOT NULL"
    )
    outcomes = {"units": "quantity", "profit": "profit"}
    measures = {"discount": "discount", **outcomes}
    n = count("*")
    group_stats_df = valid_df.groupBy("sub_category", *controls).agg(
        n.alias("n"),
        *(avg(column).alias(f"{name}_mean") for name, column in measures.items()),
        *(
            (var_pop(column) * n).alias(f"{name}_squares")
            for name, column in measures.items()
        ),
        *(
            (covar_pop("discount", column) * n).alias(f"{name}_products")
            for name, column in outcomes.items()
        ),
    )
    return group_stats_df.groupBy("sub_category").agg(
        F.sum("n").alias("line_count"),
        *(
            _weighted_mean(col(f"{name}_mean")).alias(f"avg_{name}")
            for name in measures
        ),
        *(effect_col for name in outcomes for effect_col in _within_effect(name)),
        _unadjusted_effect("units").alias("unadjusted_extra_units"),
    )


def _weighted_mean(group_value: Column) -> Column:
    return F.sum(group_value * col("n")) / F.sum("n")


def _within_effect(outcome: str) -> tuple[Column, Column]:
    """Return aggregates for the within-group effect on ``outcome`` and its standard error."""
    sum_squares = F.sum("discount_squares")
    cross_products = F.sum(f"{outcome}_products")
    slope = try_divide(cross_products, sum_squares)
    residual_sum_squares = greatest(
        F.sum(f"{outcome}_squares") - slope * cross_products, lit(0)
    )
    degrees_of_freedom = F.sum("n") - count("*") - 1
    std_error = sqrt(try_divide(residual_sum_squares, degrees_of_freedom * sum_squares))
    return (
        (slope * DISCOUNT_STEP).alias(f"extra_{outcome}"),
        (std_error * DISCOUNT_STEP).alias(f"extra_{outcome}_std_error"),
    )


def _unadjusted_effect(outcome: str) -> Column:
    """Return an aggregate for the pooled OLS effect, using within- and between-group variation."""
    x = col("discount_mean")
    y = col(f"{outcome}_mean")
    covariance = (
        F.sum(f"{outcome}_products") / F.sum("n")
        + _weighted_mean(x * y)
        - _weighted_mean(x) * _weighted_mean(y)
    )
    variance = (
        F.sum("discount_squares") / F.sum("n")
        + _weighted_mean(x * x)
        - _weighted_mean(x) * _weighted_mean(x)
    )
    has_variance = (F.sum("discount_squares") > 0) | (F.max(x) - F.min(x) > 1e-9)
    return when(has_variance, try_divide(covariance, variance) * DISCOUNT_STEP)
