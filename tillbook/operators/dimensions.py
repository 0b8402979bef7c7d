"""Gold dimensions: lifetime metrics for customers, products and locations, from silver lines.

The grain is one row per id *and* attributes, so an id recorded under two names has two rows. The
uniqueness tests report these duplicates, and ``product_master`` resolves them for products.

Spark shuffles a distinct count on both the grouping keys and the counted id, so even a hot key
such as the guest account is spread across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, struct, when

from tillbook.functions import text
from tillbook.functions.money import exact_mean, exact_sum
from tillbook.operators.cleaning import DECIMAL_PLACES
from tillbook.operators.grouping import Aggregation, CountDistinct, aggregate_at_once

CUSTOMER_KEYS = ("customer_id", "customer_name", "segment")
PRODUCT_KEYS = ("product_id", "product_name", "category", "sub_category")
GEOGRAPHY_KEYS = ("city", "state", "region", "country", "postal_code")


def dim_customers(
    lines: DataFrame, aggregate: Aggregation = aggregate_at_once
) -> DataFrame:
    """Aggregate lifetime order metrics per customer. ``loss_making_orders`` counts lines."""
    first_date = F.min("order_date")
    last_date = F.max("order_date")
    measures = {
        "total_orders": CountDistinct("order_id"),
        "lifetime_sales": exact_sum("sales"),
        "lifetime_profit": exact_sum("profit"),
        "avg_profit_margin": exact_mean("profit_margin_pct"),
        "loss_making_orders": count_if("is_loss_making"),
        "first_order_date": first_date,
        "last_order_date": last_date,
        "customer_lifespan_days": datediff(last_date, first_date).cast("bigint"),
    }
    return aggregate(lines, CUSTOMER_KEYS, measures)


def dim_products(
    lines: DataFrame, aggregate: Aggregation = aggregate_at_once
) -> DataFrame:
    """Aggregate sales metrics per product. ``avg_selling_price`` is per line, not per unit."""
    measures = {
        "times_ordered": CountDistinct("order_id"),
        "avg_selling_price": exact_mean("sales"),
        "avg_discount_given": exact_mean("discount", places=DECIMAL_PLACES["discount"]),
        "avg_profit_margin": exact_mean("profit_margin_pct"),
        "total_profit_generated": exact_sum("profit"),
        "times_sold_at_loss": count_if("is_loss_making"),
    }
    return aggregate(lines, PRODUCT_KEYS, measures)


def dim_geography(
    lines: DataFrame, aggregate: Aggregation = aggregate_at_once
) -> DataFrame:
    """Aggregate orders, customers, sales and profit per location, at postal code grain."""
    measures = {
        "total_orders": CountDistinct("order_id"),
        "unique_customers": CountDistinct("customer_id"),
        "total_sales": exact_sum("sales"),
        "total_profit": exact_sum("profit"),
        "avg_profit_margin": exact_mean("profit_margin_pct"),
    }
    return aggregate(lines, GEOGRAPHY_KEYS, measures)


DIMENSIONS = {
    "dim_customers": dim_customers,
    "dim_products": dim_products,
    "dim_geography": dim_geography,
}

DIMENSION_KEYS = {
    "dim_customers": CUSTOMER_KEYS,
    "dim_products": PRODUCT_KEYS,
    "dim_geography": GEOGRAPHY_KEYS,
}


def product_master(lines: DataFrame) -> DataFrame:
    """Return one row per trimmed product id with its most frequent name, category and sub-category.

    The mode is computed separately for each attribute, and ties go to the smallest value.
    """
    attributes = PRODUCT_KEYS[1:]
    trimmed = lines.withColumn("product_id", expr(text.strip("product_id")))
    variants = trimmed.groupBy(*PRODUCT_KEYS).count().filter(col("product_id") != "")
    value_counts = (
        variants.unpivot(
            ["product_id", "count"], list(attributes), "attribute", "value"
        )
        .groupBy("product_id", "attribute", "value")
        .agg(F.sum("count").alias("votes"))
    )
    sort_key = when(col("value").isNotNull(), struct(-col("votes"), "value"))
    is_attribute = {name: col("attribute") == name for name in attributes}
    return value_counts.groupBy("product_id").agg(
        *(
            F.min(when(is_attribute[name], sort_key))["value"].alias(name)
            for name in attributes
        ),
        F.sum(when(is_attribute["product_name"], col("votes"))).alias("line_count"),
        count(when(is_attribute["product_name"], col("value"))).alias("name_count"),
    )
