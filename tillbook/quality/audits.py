"""Audits of order lines and the change feed: duplicates, conflicts, outliers, lag and join fan-out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    unix_micros,
    upper,
)

from tillbook.functions.money import from_cents, total_cents
from tillbook.functions.periods import SECONDS_PER_HOUR, utc_date
from tillbook.functions.text import PADDING
from tillbook.operators.dimensions import CUSTOMER_KEYS, PRODUCT_KEYS
from tillbook.operators.joins import Lookup, join_lookups, with_reliable_size_estimate
from tillbook.operators.rows import (
    concat_matching_names,
    find_duplicate_values,
    union_all,
)
from tillbook.operators.running import exact_medians
from tillbook.sources.scratch import materialize

ORDER_HEADER_COLUMNS = ("customer_id", "order_date", "ship_mode", "postal_code")

POSTAL_CODE_DIGITS = 5


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Remove exact duplicate lines, recording the number of occurrences in ``copies``.

    Distinct lines sharing a ``row_id`` are all kept and flagged as ``row_id_conflict``, since there
    is no way to tell which is correct. Most lines have a unique ``row_id`` and skip full comparison.
    """
    duplicate_ids = with_reliable_size_estimate(
        find_duplicate_values(lines, "row_id").select("row_id")
    )
    unique_id_lines, duplicate_id_lines = (
        join_lookups(lines, Lookup(duplicate_ids, ["row_id"], how, match_nulls=True))
        for how in ("left_anti", "left_semi")
    )
    deduplicated = materialize(
        duplicate_id_lines.groupBy(*lines.columns).agg(count("*").alias("copies"))
    )
    with_conflict_counts = join_lookups(
        deduplicated, Lookup(find_duplicate_values(deduplicated, "row_id"), ["row_id"])
    )
    return union_all(
        [unique_id_lines.withColumn("copies", lit(1)), with_conflict_counts]
    ).select(*deduplicated.columns, isnotnull("count").alias("row_id_conflict"))


def order_header_conflicts(
    lines: DataFrame, columns: Sequence[str] = ORDER_HEADER_COLUMNS
) -> DataFrame:
    """Return one row per order and column where the order's lines have conflicting non-null values.

    A min/max comparison first finds the few conflicting orders, so distinct counts are only
    computed for their lines.
    """
    has_conflict = array_contains(array(*(F.min(c) != F.max(c) for c in columns)), True)
    conflicting_orders = (
        lines.groupBy("order_id")
        .agg(has_conflict.alias("disagrees"))
        .filter("disagrees")
    )
    conflicting_lines = join_lookups(
        lines, Lookup(conflicting_orders, ["order_id"], "left_semi")
    )
    string_values = conflicting_lines.select(
        "order_id", *(col(c).cast("string") for c in columns)
    )
    return (
        string_values.unpivot("order_id", list(columns), "column_name", "value")
        .groupBy("order_id", "column_name")
        .agg(
            count_distinct("value").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count("*").alias("line_count"),
        )
        .filter(col("value_count") > 1)
    )


def unit_price_outliers(
    lines: DataFrame, factor: float = 4, minimum_lines: int = 5
) -> DataFrame:
    """Find lines whose unit price is more than ``factor`` times above or below the product median."""
    unit_prices = lines.filter(
        "product_id IS NOT NULL AND sales > 0 AND quantity > 0"
    ).selectExpr(
        "row_id", "order_id", "product_id", "try_divide(sales, quantity) AS unit_price"
    )
    medians = exact_medians(unit_prices, ["product_id"], "unit_price")
    eligible_medians = medians.filter(col("row_count") >= minimum_lines)
    ratio = col("unit_price") / col("median")
    return (
        join_lookups(unit_prices, Lookup(eligible_medians, ["product_id"], "inner"))
        .filter(~ratio.between(1 / factor, factor))
        .select(
            *unit_prices.columns,
            col("median").alias("median_price"),
            ratio.alias("price_ratio"),
        )
    )


def postal_code_variants(lines: DataFrame) -> DataFrame:
    """Find postal code variants that duplicate a location in the geography dimension.

    ``standard_code`` restores leading zeros and strips padding, a suffix or a spreadsheet's trailing
    ``.0``. Codes in other formats are uppercased with whitespace removed. A variant is reported if
    the same city has another variant with the same standard code.
    """
    variants = lines.groupBy("country", "state", "city", "postal_code").agg(
        count("*").alias("line_count")
    )
    zip_pattern = rf"\A{PADDING}(\d{{3,{POSTAL_CODE_DIGITS}}})(?:-\d+|\.0)?{PADDING}\z"
    digits = nullif(regexp_extract("postal_code", zip_pattern, 1), lit(""))
    fallback_code = upper(regexp_replace("postal_code", PADDING, ""))
    standard_code = coalesce(lpad(digits, POSTAL_CODE_DIGITS, "0"), fallback_code)
    location_window = Window.partitionBy("country", "state", "city", "standard_code")
    with_variant_counts = variants.withColumn(
        "standard_code", standard_code
    ).withColumn("spellings", count("*").over(location_window))
    return with_variant_counts.filter("spellings > 1")


def feed_lateness(changes: DataFrame) -> DataFrame:
    """Summarize change counts, redeliveries and delivery delay by UTC arrival date."""
    delay_micros = unix_micros("received_at") - unix_micros("changed_at")
    delay_hours = delay_micros / (SECONDS_PER_HOUR * 10**6)
    deliveries = changes.groupBy("update_id", "changed_at", "received_at").count()
    return deliveries.groupBy(utc_date("received_at").alias("received_date")).agg(
        count("*").alias("changes"),
        F.sum(col("count") - 1).alias("redeliveries"),
        count_if(delay_hours > 1).alias("over_an_hour_late"),
        count_if(delay_hours > 24).alias("over_a_day_late"),
        F.max(delay_hours).alias("max_delay_hours"),
    )


def join_fanout(lines: DataFrame) -> DataFrame:
    """Report ids with multiple dimension rows, their differing columns and the sales fact fan-out."""
    customer_fanout = _dimension_fanout(lines, "customer", CUSTOMER_KEYS)
    return customer_fanout.unionByName(
        _dimension_fanout(lines, "product", PRODUCT_KEYS)
    )


def _dimension_fanout(
    lines: DataFrame, dimension: str, keys: Sequence[str]
) -> DataFrame:
    id_column, *attributes = keys
    dimension_rows = (
        lines.filter(isnotnull(id_column))
        .groupBy(*keys)
        .agg(count("*").alias("lines"), total_cents("sales").alias("cents"))
    )
    extra_rows = count("*") - 1
    return (
        dimension_rows.groupBy(
            lit(dimension).alias("dimension"), col(id_column).alias("id_value")
        )
        .agg(
            count("*").alias("variants"),
            concat_matching_names(
                {name: _has_multiple_values(name) for name in attributes}
            ).alias("differing_columns"),
            F.sum("lines").alias("line_count"),
            (F.sum("lines") * extra_rows).alias("extra_lines"),
            from_cents(F.sum("cents") * extra_rows).alias("extra_sales"),
        )
        .filter(col("variants") > 1)
    )


def _has_multiple_values(name: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, treating null as a value."""
    return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
