"""Schemas of the inputs and stored layers, as ``column name -> SQL type`` mappings."""

from collections.abc import Mapping

Columns = Mapping[str, str]

BRONZE: Columns = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "string",
    "ship_date": "string",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": "double",
    "quantity": "bigint",
    "discount": "double",
    "profit": "double",
}

NUMBER_COLUMNS = tuple(
    name for name, sql_type in BRONZE.items() if sql_type != "string"
)

BRANCH_LINES: Columns = dict.fromkeys(BRONZE, "string")

CHANGES: Columns = {
    "update_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp",
    "received_at": "timestamp",
    **BRONZE,
}

EXPORT_ARCHIVE: Columns = {
    "file_id": "bigint",
    "line_no": "bigint",
    "line_bytes": "binary",
}

SILVER: Columns = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "date",
    "ship_date": "date",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "quantity": "bigint",
    "sales": "double",
    "discount": "double",
    "profit": "double",
    "days_to_ship": "bigint",
    "profit_margin_pct": "double",
    "discounted_sales": "double",
    "is_loss_making": "boolean",
    "shipping_speed": "string",
    "order_year": "bigint",
    "order_month": "bigint",
    "order_year_month": "string",
    "loaded_at": "timestamp",
}


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())
