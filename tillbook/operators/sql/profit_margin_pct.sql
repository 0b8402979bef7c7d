SELECT
    row_id, order_id,
    loaded.sales AS raw_sales,
    loaded.profit AS raw_profit,
    profit_margin_pct
FROM ${traced_silver_lines}
