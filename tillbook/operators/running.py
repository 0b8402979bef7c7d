"""Running totals and ranks over groups too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lead,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillbook.operators.joins import (
    find_hot_keys,
    join_null_safe,
    with_reliable_size_estimate,
)
from tillbook.sources.scratch import materialize

_SLICE = "_slice"


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each of the integer ``measures``.

    Equivalent to a windowed sum, but a group does not have to fit in one task. Rows are
    range-partitioned into evenly sized slices, and each slice is offset by the subtotals of the
    preceding ones. ``order_by`` must be unique within a group. Summing 1 gives a rank.
    """
    partitioned_df = df.repartitionByRange(*partition_by, *order_by)
    sliced_df = materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))
    keys = [*partition_by, _SLICE]

    running_window = Window.partitionBy(*partition_by).orderBy(_SLICE)
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = sliced_df.groupBy(*keys).agg(
        *(F.sum(m).alias(name) for name, m in measures.items())
    )
    offsets_df = subtotals_df.select(
        *keys,
        *(
            (F.sum(name).over(running_window) - col(name)).alias(f"running_{name}")
            for name in measures
        ),
        *(F.sum(name).over(total_window).alias(f"total_{name}") for name in measures),
    )

    slice_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"running_{name}": col(f"running_{name}") + F.sum(measure).over(slice_window)
        for name, measure in measures.items()
    }
    return (
        join_null_safe(sliced_df, with_reliable_size_estimate(offsets_df), keys)
        .withColumns(running_sums)
        .drop(_SLICE)
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row of the materialized ``df`` in a single shuffle.

    Non-skewed groups use a window. The few hot keys are aggregated across all tasks instead, and
    the results are broadcast. Repartitioning first keeps computed arguments out of the shuffle.
    """
    group_window = Window.partitionBy(*keys)
    window_exprs = {name: expr.over(group_window) for name, expr in aggregates.items()}
    if not (hot_key_hashes := find_hot_keys(df, keys)):
        return df.repartition(*keys).withColumns(window_exprs)
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    hot_agg_df = (
        df.filter(is_hot)
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    hot_df = join_null_safe(df.filter(is_hot), broadcast(hot_agg_df), keys)
    return (
        df.filter(~is_hot)
        .repartition(*keys)
        .withColumns(window_exprs)
        .unionByName(hot_df)
    )


def cumulative_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``running_rows`` and ``total_rows`` per group and distinct value of ``column``."""
    counts_df = df.groupBy(*keys, column).count()
    return running_totals(counts_df, [column], {"rows": col("count")}, keys)


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the ``median`` and ``row_count`` of a non-null ``column`` for groups of any size.

    Spark's ``median`` holds all values of a group in one task. This finds the midpoint of the
    cumulative count instead, averaging the two middle values when the count is even.
    """
    doubled_running_count = 2 * col("running_rows")
    row_count = col("total_rows")
    lower_median = F.min(when(doubled_running_count >= row_count, col(column)))
    upper_median = F.min(when(doubled_running_count > row_count, col(column)))
    return (
        cumulative_counts(df, keys, column)
        .groupBy(*keys)
        .agg(
            ((lower_median + upper_median) / 2).alias("median"),
            F.max(row_count).alias("row_count"),
        )
    )


def fill_gaps(
    df: DataFrame, keys: Sequence[str], step_column: str, through: str | None = None
) -> DataFrame:
    """Forward-fill the missing dates or integers of ``step_column`` in each series.

    ``is_gap`` flags the filled rows. A series ends at its last row, or at the ``through`` column if
    given. Each series has one row per step, so the calendar range bounds the window size.
    """
    next_step = lead(step_column).over(Window.partitionBy(*keys).orderBy(step_column))
    ranges_df = df.withColumn(
        "_until", coalesce(next_step - 1, col(through or step_column))
    )
    other_columns = [name for name in df.columns if name != step_column]
    filled_df = ranges_df.select(
        *other_columns,
        posexplode(sequence(step_column, "_until")).alias("is_gap", step_column),
    )
    return filled_df.withColumn("is_gap", col("is_gap") > 0)
