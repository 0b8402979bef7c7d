"""Reconciliation of order lines across layers and between extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lit,
)

from tillbook.functions.money import (
    to_cents,
    from_cents,
    sum_of_cents,
    total,
    total_cents,
)
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.rows import union_all

MONTH_COLUMN = "order_year_month"


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, sales: DataFrame, profitability: DataFrame
) -> DataFrame:
    """Compare row counts and revenue by order month, computed independently for each layer.

    A month is ``balanced`` if the fact tables have neither dropped nor duplicated any silver lines.
    """
    row_count = count("*")
    sales_cents = total_cents("sales")
    dropped_count = count_if(isnull("order_id"))
    layers = (
        (
            clean_lines(bronze),
            [row_count.alias("bronze_rows"), dropped_count.alias("dropped_rows")],
        ),
        (silver, [row_count.alias("silver_rows"), sales_cents.alias("silver_sales")]),
        (sales, [row_count.alias("fact_rows"), sales_cents.alias("fact_revenue")]),
        (profitability, [total_cents("total_revenue").alias("summary_revenue")]),
    )
    layer_totals = union_all(
        layer.groupBy(MONTH_COLUMN).agg(*measures) for layer, measures in layers
    )
    count_columns = ("bronze_rows", "dropped_rows", "silver_rows", "fact_rows")
    amount_columns = ("silver_sales", "fact_revenue", "summary_revenue")
    monthly_totals = layer_totals.groupBy(MONTH_COLUMN).agg(
        *(total(name).alias(name) for name in count_columns),
        *(from_cents(total(name)).alias(name) for name in amount_columns),
    )
    is_balanced = expr(
        "fact_rows = silver_rows AND silver_sales = fact_revenue AND fact_revenue = summary_revenue"
    )
    return monthly_totals.withColumn("balanced", is_balanced)


def diff_extracts(loaded: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the row ids that a restated extract adds, removes or changes in the months it covers.

    Both inputs are cleaned lines and are compared as multisets. They are unioned and aggregated
    rather than joined, so duplicate row ids cannot cause join fan-out.
    """
    old_lines, new_lines = (
        df.drop("loaded_at").filter("row_id IS NOT NULL") for df in (loaded, restated)
    )
    in_restated_months = col(MONTH_COLUMN).isin(
        new_lines.agg(collect_set(MONTH_COLUMN)).first()[0]
    )
    combined = union_all(
        df.filter(in_restated_months).withColumn("is_new", lit(df is new_lines))
        for df in (old_lines, new_lines)
    )
    version_counts = combined.groupBy(*new_lines.columns).agg(
        count_if(~col("is_new")).alias("old_rows"), count_if("is_new").alias("new_rows")
    )
    count_delta = col("new_rows") - col("old_rows")
    row_diffs = (
        version_counts.groupBy("row_id")
        .agg(
            bool_or(count_delta != 0).alias("differs"),
            F.sum("old_rows").alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
            sum_of_cents(to_cents("sales") * count_delta).alias("sales_delta"),
            sum_of_cents(to_cents("profit") * count_delta).alias("profit_delta"),
        )
        .filter("differs")
    )
    change_kind_sql = "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
    return row_diffs.selectExpr(
        "row_id",
        f"{change_kind_sql} AS change_kind",
        "old_rows",
        "new_rows",
        "sales_delta",
        "profit_delta",
    )
