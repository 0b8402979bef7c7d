"""Change data capture (CDC) semantics for order lines from the order system.

Each change carries the full after-image of a line. For each ``row_id``, the change with the
highest version wins, regardless of arrival order or duplicate delivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number, struct

from tillbook.operators.cleaning import clean_lines

VERSION_COLUMNS = ("changed_at", "update_id")


def change_version() -> Column:
    """Return the version struct used to order the changes to a line."""
    return struct(*VERSION_COLUMNS)


def get_latest_changes(changes: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest change, cleaned, for each combination of ``row_id`` and ``per`` columns.

    ``is_live`` is false for deletes and for lines with a null order id. Spark also applies the
    one-row limit before the shuffle, so frequently updated lines do not cause skew.
    """
    latest_first = Window.partitionBy("row_id", *per).orderBy(
        *map(desc, VERSION_COLUMNS)
    )
    latest = changes.withColumn("place", row_number().over(latest_first)).filter(
        "place = 1"
    )
    is_live = expr("change_type != 'delete' AND order_id IS NOT NULL")
    passthrough_cols = [*per, *VERSION_COLUMNS, "is_live"]
    return clean_lines(latest.withColumn("is_live", is_live), keep=passthrough_cols)
