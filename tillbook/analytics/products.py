"""Product analytics: profit rankings, ABC classification and near-duplicate detection."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit, row_number, when

from tillbook.functions import text
from tillbook.functions.money import Limbs, exact_total
from tillbook.operators.pairs import similar_sets
from tillbook.operators.rows import drop_null_order_dates
from tillbook.operators.running import running_totals

# Exclusive upper bounds per class on the cumulative revenue percentage of higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

NAME_SIMILARITY_THRESHOLD = Fraction(4, 5)


def product_leaders(lines: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` products by profit and by loss per year, region and category.

    Spark applies the top-N limit within each task before shuffling for the ranking.
    """
    keys = ("order_year", "region", "category")
    products = (
        drop_null_order_dates(lines.filter("product_id IS NOT NULL"))
        .groupBy(*keys, "product_id")
        .agg(
            exact_total("sales").alias("revenue"),
            exact_total("profit").alias("profit"),
            count_if("is_loss_making").alias("loss_lines"),
        )
        .filter("profit != 0")
        .withColumn("side", expr("if(profit > 0, 'best', 'worst')"))
    )
    rank_window = Window.partitionBy(*keys, "side").orderBy(
        F.abs("profit").desc(), "product_id"
    )
    ranked = products.withColumn("rank_no", row_number().over(rank_window))
    rank_no = col("rank_no")
    return ranked.filter(rank_no <= top).select(
        *keys,
        "side",
        rank_no.cast("bigint"),
        "product_id",
        "revenue",
        "profit",
        "loss_lines",
    )


def product_abc(lines: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify them A, B or C by cumulative share."""
    sales = Limbs.of("sales").summed()
    products = (
        lines.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            sales.amount().alias("revenue"),
            sales.high.alias("high"),
            sales.low.alias("low"),
        )
        .filter("revenue > 0")
    )
    measures = {"products": lit(1), "high": col("high"), "low": col("low")}
    ranked = running_totals(products, [desc("revenue"), "product_id"], measures)
    preceding_revenue = Limbs(
        expr("running_high - high"), expr("running_low - low")
    ).units()
    cumulative_revenue = Limbs(col("running_high"), col("running_low")).units()
    total_revenue = Limbs(col("total_high"), col("total_low")).units()
    # Division is correctly rounded, so a share exactly on a threshold yields the same double.
    preceding_share = preceding_revenue / total_revenue
    abc_class = (
        when(preceding_share < CLASS_A_PERCENT / 100, "A")
        .when(preceding_share < CLASS_B_PERCENT / 100, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        col("running_products").alias("rank_no"),
        (cumulative_revenue / total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def similar_product_names(
    products: DataFrame, threshold: Fraction = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find near-duplicate pairs in ``product_master`` by Jaccard similarity of name tokens."""
    tokenized = products.selectExpr(
        "product_id AS item", f"{text.extract_distinct_words('product_name')} AS tokens"
    )
    return similar_sets(tokenized, threshold).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS shared_words",
        "shared / either AS similarity",
    )
