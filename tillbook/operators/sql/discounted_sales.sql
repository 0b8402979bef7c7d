SELECT
    row_id, order_id,
    loaded.sales AS raw_sales,
    loaded.discount AS raw_discount,
    discounted_sales
FROM ${traced_silver_lines}
