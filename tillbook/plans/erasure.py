"""Erase the PII of inactive customers."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillbook.functions import dates, text
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.plans.bronze import read_bronze_lines, list_bronze_tables
from tillbook.plans.gold import build_gold
from tillbook.plans.incremental import refresh_incremental_gold
from tillbook.plans.lines import LineTable
from tillbook.sources.scratch import short_lived, spool
from tillbook.sources.warehouse import Warehouse

PII_COLUMNS = ("customer_id", "customer_name", "city", "postal_code")

_CUSTOMER_KEY_SQL = f"{text.strip('customer_id')} AS _buyer"


def erase_inactive_customers(warehouse: Warehouse, cutoff: date) -> int:
    """Null out the PII of customers whose last order is before ``cutoff`` and return their count.

    Customers are identified by trimmed customer ID. Orders in bronze and orders merged into silver
    both count as activity. No order lines are deleted. Silver and its change log are rewritten,
    then gold and incremental gold are rebuilt. Bronze is rewritten last so that retrying an
    interrupted run finds the same customers. No old data files of these tables are retained.

    Other copies are not erased: exports, quarantine tables, releases, the star schema, reports and
    the tables of other streams.
    """
    silver = LineTable(warehouse)
    order_date_sql = f"{dates.month_first_date('order_date')} AS order_date"
    orders = read_bronze_lines(warehouse).selectExpr(_CUSTOMER_KEY_SQL, order_date_sql)
    orders = orders.union(silver.read().selectExpr(_CUSTOMER_KEY_SQL, "order_date"))
    last_orders = (
        orders.dropna().groupBy("_buyer").agg(F.max("order_date").alias("_last_order"))
    )
    with short_lived():
        expired = spool(last_orders.filter(col("_last_order") < lit(cutoff)))
        silver.rewrite(partial(_erase_pii, expired=expired))
        build_gold(warehouse, silver.read())
        refresh_incremental_gold(warehouse)
        for name in list_bronze_tables(warehouse):
            warehouse.store(name, _erase_pii(warehouse.read(name), expired))
        return expired.count()


def _erase_pii(lines: DataFrame, expired: DataFrame) -> DataFrame:
    joined = join_lookups(
        lines.selectExpr("*", _CUSTOMER_KEY_SQL), Lookup(expired, ["_buyer"])
    )
    retain_pii = col("_last_order").isNull()
    masked_columns = {name: when(retain_pii, col(name)) for name in PII_COLUMNS}
    return joined.withColumns(masked_columns).drop("_buyer", "_last_order")
