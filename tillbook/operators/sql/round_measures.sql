SELECT
    row_id, order_id,
    loaded.sales AS raw_sales,
    loaded.discount AS raw_discount,
    loaded.profit AS raw_profit,
    sales, discount, profit
FROM ${traced_silver_lines}
