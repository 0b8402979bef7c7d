"""Gold fact tables: sales by line and profitability by month.

Lines are joined to the dimensions on the id alone, so an id with several dimension rows causes
join fan-out in both facts. This is preserved because downstream reports depend on it;
``quality.audits.join_fanout`` measures it and ``plans.star`` provides a fact table without it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tillbook.functions.money import (
    Limbs,
    to_cents,
    exact_mean,
    exact_sum,
    from_cents,
    total,
)
from tillbook.operators.cleaning import DECIMAL_PLACES
from tillbook.operators.grouping import Aggregation, CountDistinct, aggregate_at_once
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.rows import explode_range, find_duplicate_values

SALES_COLUMNS = (
    "order_id",
    "row_id",
    "customer_id",
    "product_id",
    "order_date",
    "ship_date",
    "order_year",
    "order_month",
    "order_year_month",
    "ship_mode",
    "days_to_ship",
    "shipping_speed",
    "customer_name",
    "segment",
    "customer_total_orders",
    "product_name",
    "category",
    "sub_category",
    "city",
    "state",
    "region",
    "country",
    "postal_code",
    "quantity",
    "sales",
    "discount",
    "discounted_sales",
    "profit",
    "profit_margin_pct",
    "is_loss_making",
)

PROFITABILITY_KEYS = (
    "order_year",
    "order_year_month",
    "region",
    "category",
    "sub_category",
    "segment",
    "shipping_speed",
)

# A region has many rows per month. The other keys break ties to keep the order deterministic.
RUNNING_ORDER = (
    "order_year_month",
    "category",
    "sub_category",
    "segment",
    "shipping_speed",
)


def build_customer_lookup(customers: DataFrame) -> Lookup:
    """Build a lookup for ``customer_total_orders``. Null ids never match, so they get null."""
    order_counts = customers.select(
        "customer_id", col("total_orders").alias("customer_total_orders")
    )
    return Lookup(order_counts, ["customer_id"], hashed=True)


def build_product_lookup(products: DataFrame) -> Lookup:
    """Build a lookup for ``dim_product_name`` and ``product_avg_margin``. Null ids get nulls."""
    margins = products.select(
        "product_id",
        col("product_name").alias("dim_product_name"),
        col("avg_profit_margin").alias("product_avg_margin"),
    )
    return Lookup(margins, ["product_id"])


def fact_sales(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each line with its customer's order count, once per pair of matching dimension rows.

    No product columns are needed, so only the few duplicated product ids are joined. These can be
    broadcast even when the full product dimension is too large, which avoids shuffling all lines.
    """
    duplicates = explode_range(
        find_duplicate_values(products, "product_id"), col("count"), "copy"
    )
    product_fanout = Lookup(duplicates.select("product_id"), ["product_id"])
    return join_lookups(lines, build_customer_lookup(customers), product_fanout).select(
        *SALES_COLUMNS
    )


def with_fanout_count(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``copies``, each line's row count in ``fact_sales``, without materializing those rows."""
    lookups = [
        Lookup(
            find_duplicate_values(dimension, key).withColumnRenamed(
                "count", f"{key}_rows"
            ),
            [key],
        )
        for key, dimension in (("customer_id", customers), ("product_id", products))
    ]
    fanout = expr("coalesce(customer_id_rows, 1) * coalesce(product_id_rows, 1)")
    return join_lookups(lines, *lookups).select(*lines.columns, fanout.alias("copies"))


def fact_profitability(
    sales: DataFrame, frame: str = "rows", aggregate: Aggregation = aggregate_at_once
) -> DataFrame:
    """Compute monthly profitability and running revenue from ``fact_sales`` or ``with_fanout_count``."""
    return with_running_revenue(profitability_groups(sales, aggregate), frame)


def profitability_groups(
    sales: DataFrame, aggregate: Aggregation = aggregate_at_once
) -> DataFrame:
    """Aggregate the measures of each profitability group, plus ``sales_limbs`` for running totals.

    ``total_discount_given`` sums rates, not amounts, and ``loss_making_orders`` counts lines.
    """
    fanout = _copies(sales)
    revenue = Limbs.of("sales", weight=fanout).summed()
    measures = {
        "total_orders": CountDistinct("order_id"),
        "total_units_sold": F.sum(col("quantity") * fanout),
        "total_revenue": revenue.amount(),
        "total_discounted_revenue": exact_sum("discounted_sales", weight=fanout),
        "total_profit": exact_sum("profit", weight=fanout),
        "avg_profit_margin": exact_mean("profit_margin_pct", weight=fanout),
        "total_discount_given": exact_sum(
            "discount", places=DECIMAL_PLACES["discount"], weight=fanout
        ),
        "avg_days_to_ship": exact_mean(
            "days_to_ship", places=0, round_to=1, weight=fanout
        ),
        "loss_making_orders": total(when(col("is_loss_making"), fanout)),
        "sales_limbs": revenue.packed(),
    }
    return aggregate(sales, PROFITABILITY_KEYS, measures)


def with_running_revenue(groups: DataFrame, frame: str = "rows") -> DataFrame:
    """Add cumulative revenue per region, through the current row (``rows``) or month (``range``).

    The window runs over aggregated groups, so its size depends on the number of months and the
    cardinality of the other grouping keys, not on the number of lines.
    """
    region_window = Window.partitionBy("region")
    running_window = {
        "rows": region_window.orderBy(*RUNNING_ORDER).rowsBetween(
            Window.unboundedPreceding, 0
        ),
        "range": region_window.orderBy("order_year_month"),
    }[frame]
    running_revenue = Limbs.unpacked("sales_limbs").summed(running_window).amount()
    return groups.withColumn("running_revenue_by_region", running_revenue).drop(
        "sales_limbs"
    )


def month_end_revenue(sales: DataFrame) -> DataFrame:
    """Compute monthly and running revenue per region from ``fact_sales`` or ``with_fanout_count``."""
    monthly_sales = sales.groupBy("region", "order_year_month").agg(
        Limbs.of("sales", weight=_copies(sales)).summed().packed().alias("sales_limbs")
    )
    running_window = Window.partitionBy("region").orderBy("order_year_month")
    revenue = Limbs.unpacked("sales_limbs")
    amounts = {
        "month_revenue": revenue.amount(),
        "running_revenue": revenue.summed(running_window).amount(),
    }
    return monthly_sales.withColumns(amounts).drop("sales_limbs")


def line_margin_vs_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each line's margin with its product's average, once per matching dimension row."""
    margin_gap = from_cents(
        to_cents("profit_margin_pct") - to_cents("product_avg_margin")
    )
    return join_lookups(lines, build_product_lookup(products)).select(
        "row_id",
        "order_id",
        "product_id",
        "profit_margin_pct",
        "dim_product_name",
        "product_avg_margin",
        margin_gap.alias("margin_gap"),
    )


def _copies(sales: DataFrame) -> Column:
    return col("copies") if "copies" in sales.columns else lit(1)
