"""Column-level profiling of bronze data and comparison of the two cleaning rule sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, struct, when, zeroifnull

from tillbook.functions import numbers, text
from tillbook.functions.money import total, to_minor_units
from tillbook.operators.cleaning import DECIMAL_PLACES, clean_lines, drop_null_keys
from tillbook.operators.rows import explode_records, union_all
from tillbook.schemas import SILVER
from tillbook.sources.tables import create_small_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile nulls, cardinality, skew, padding, length and range per string or numeric column.

    All statistics are exact. Each column is read once and pre-aggregated to value counts before the
    shuffle, so skewed values add no cost. NaN and infinities are treated as null.
    """
    dtypes = dict(df.dtypes)
    finite_doubles = {
        name: expr(numbers.finite_or_null(name))
        for name in dtypes
        if dtypes[name] == "double"
    }
    df = df.withColumns(finite_doubles)
    return union_all(
        _profile_columns_of_type(
            df, [name for name in dtypes if dtypes[name] == sql_type], sql_type
        )
        for sql_type in dict.fromkeys(dtypes.values())
    )


def _profile_columns_of_type(
    df: DataFrame, columns: Sequence[str], sql_type: str
) -> DataFrame:
    """Profile columns of one type, so unpivoting needs no cast that could merge distinct values."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    placeholder_rows = [(name, None, 0) for name in columns]
    placeholder_counts = create_small_dataframe(
        df.sparkSession, placeholder_rows, dict(value_counts.dtypes)
    )

    value, count = col("value"), col("count")
    padded_count = max_length = min_value = max_value = lit(None)
    if sql_type == "string":
        padded_count = total(when(value != expr(text.strip("value")), count))
        max_length = F.max(length(value))
    else:
        min_value, max_value = F.min(value), F.max(value)
    return (
        value_counts.unionByName(placeholder_counts)
        .groupBy("column_name")
        .agg(
            total(count).alias("row_count"),
            total(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
            padded_count.cast("bigint").alias("padded_count"),
            max_length.cast("bigint").alias("max_length"),
            min_value.cast("double").alias("min_number"),
            max_value.cast("double").alias("max_number"),
        )
    )


def compare_cleaning_rules(bronze: DataFrame) -> DataFrame:
    """Compare the ``sql`` and ``frame`` rules: mismatch count and max difference per silver column.

    Both rule sets are applied to the same row, so no join or row key is needed.
    """
    compared_columns = [name for name in SILVER if name != "loaded_at"]
    lines = drop_null_keys(bronze).withColumn("source", struct("*"))
    sql_cleaned = clean_lines(lines, "sql", keep=["source"])
    frame_input = sql_cleaned.select(
        struct(*compared_columns).alias("other"), "source.*"
    )
    comparison = clean_lines(frame_input, "frame", keep=["other"])
    diff_stats = comparison.agg(
        F.count("*").alias("compared_rows"),
        *(
            expr(f"count_if(NOT {name} <=> other.{name}) AS {name}")
            for name in compared_columns
        ),
        *(_max_difference(name).alias(f"{name}_gap") for name in compared_columns),
    )
    results = (
        {
            "column_name": name,
            "compared_rows": col("compared_rows"),
            "differing_rows": col(name),
            "max_abs_difference": col(f"{name}_gap"),
        }
        for name in compared_columns
    )
    return diff_stats.select(explode_records(results))


def _max_difference(name: str) -> Column:
    if SILVER[name] != "double":
        return lit(None).cast("double")
    scale = DECIMAL_PLACES.get(name, 2)
    abs_difference = F.abs(
        to_minor_units(name, scale) - to_minor_units(f"other.{name}", scale)
    )
    return zeroifnull(F.max(abs_difference)) / 10**scale
