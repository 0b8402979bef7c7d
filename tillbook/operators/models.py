"""All models as query plans over bronze, for ad hoc queries that do not need persisted tables."""

from pyspark.sql import DataFrame

from tillbook.operators import facts
from tillbook.operators.cleaning import clean_orders
from tillbook.operators.dimensions import DIMENSIONS


def plan_dimensions(bronze_df: DataFrame) -> dict[str, DataFrame]:
    """Return the three dimensions by name. Unlike the facts, planning them triggers no job."""
    cleaned_df = clean_orders(bronze_df)
    return {name: build(cleaned_df) for name, build in DIMENSIONS.items()}


def plan_models(bronze_df: DataFrame) -> dict[str, DataFrame]:
    """Return the staging, silver and five gold models by name. Spark prunes unused columns."""
    cleaned_df = clean_orders(bronze_df)
    dimensions = plan_dimensions(bronze_df)
    sales_df = facts.fact_sales(
        cleaned_df, dimensions["dim_customers"], dimensions["dim_products"]
    )
    return {
        "stg_orders": bronze_df,
        "orders_cleaned": cleaned_df,
        **dimensions,
        "fact_sales": sales_df,
        "fact_profitability": facts.fact_profitability(sales_df),
    }
