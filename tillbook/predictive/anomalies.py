"""Detect anomalies that pass the quality gates: mistyped prices or quantities, shipping delays."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    hypot,
    percentile_approx,
    when,
    zeroifnull,
)

from tillbook.operators.joins import Lookup, join_lookups
from tillbook.sources.scratch import spool

# Minimum z-score denominator for each signal. Without this floor, small differences in a nearly
# constant signal would produce extreme scores.
MIN_SPREADS = {
    "price": 0.05,
    "quantity": 0.25,
    "discount": 0.05,
    "margin": 0.02,
    "shipping": 0.1,
}

# These signals are centered on the median of their peer group: lines with the same key value.
SIGNALS_BY_PEER_KEY = {"product_id": ("price", "margin"), "ship_mode": ("shipping",)}

_TAIL_QUANTILES = [0.025, 0.5, 0.975]
_TAIL_Z_SCORE = 1.96
_QUANTILE_ACCURACY = 1000


def score_orders(lines: DataFrame) -> DataFrame:
    """Return one row per order with its ``anomaly_score``, ``main_reason`` and five deviations.

    Each deviation is a signal's largest absolute robust z-score across the order's lines. The
    score is their Euclidean norm, so several mild deviations accumulate. Typical orders score
    about 2. Nulls contribute 0 because missing values are handled by the quality gates.
    """
    signals_df = spool(
        lines.selectExpr(
            "order_id",
            *SIGNALS_BY_PEER_KEY,
            "if(sales >= 0, ln(try_divide(sales + 0.01D, quantity)), NULL) AS price",
            "ln(quantity) AS quantity",
            "discount",
            "asinh(profit_margin_pct / 100 + discount) AS margin",
            "asinh(days_to_ship) AS shipping",
        )
    )
    median_lookups = (
        _peer_median_lookup(signals_df, key) for key in SIGNALS_BY_PEER_KEY
    )
    centered_df = join_lookups(signals_df, *median_lookups).withColumns(
        {
            name: col(name) - col(f"usual_{name}")
            for names in SIGNALS_BY_PEER_KEY.values()
            for name in names
        }
    )
    signal_quantiles = centered_df.agg(
        *(_quantiles(name, _TAIL_QUANTILES) for name in MIN_SPREADS)
    ).first()

    deviation_cols = {name: f"{name}_deviation" for name in MIN_SPREADS}
    orders_df = centered_df.groupBy("order_id").agg(
        count("*").alias("line_count"),
        *(
            zeroifnull(F.max(_robust_z_score(name, quantiles))).alias(
                deviation_cols[name]
            )
            for name, quantiles in zip(MIN_SPREADS, signal_quantiles)
        ),
    )
    score = reduce(hypot, deviation_cols.values())
    reasons = (
        expr(f"struct({c} AS size, '{name}' AS name)")
        for name, c in deviation_cols.items()
    )
    return orders_df.select(
        "order_id",
        "line_count",
        score.alias("anomaly_score"),
        when(score > 0, greatest(*reasons)["name"]).alias("main_reason"),
        *deviation_cols.values(),
    )


def _peer_median_lookup(signals_df: DataFrame, key: str) -> Lookup:
    medians = (
        _quantiles(name, 0.5).alias(f"usual_{name}")
        for name in SIGNALS_BY_PEER_KEY[key]
    )
    return Lookup(spool(signals_df.groupBy(key).agg(*medians)), [key])


def _quantiles(signal: str, probabilities: float | list[float]) -> Column:
    return percentile_approx(signal, probabilities, _QUANTILE_ACCURACY)


def _robust_z_score(signal: str, quantiles: Sequence[float] | None) -> Column:
    """Return the absolute robust z-score, scaled per side of the median as signals are skewed."""
    low, median, high = quantiles or (0.0, 0.0, 0.0)
    lower_scale, upper_scale = (
        max(tail_width / _TAIL_Z_SCORE, MIN_SPREADS[signal])
        for tail_width in (median - low, high - median)
    )
    return greatest(
        (col(signal) - median) / upper_scale, (median - col(signal)) / lower_scale
    )
