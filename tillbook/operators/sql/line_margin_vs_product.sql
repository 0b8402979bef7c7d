SELECT
    row_id, order_id, product_id, profit_margin_pct,
    products.product_name AS dim_product_name,
    avg_profit_margin AS product_avg_margin,
    (profit_margin_pct::DECIMAL(17, 2) - avg_profit_margin::DECIMAL(17, 2))::DOUBLE AS margin_gap
FROM ${silver_lines} AS lines
LEFT JOIN ${dim_products} AS products USING (product_id)
