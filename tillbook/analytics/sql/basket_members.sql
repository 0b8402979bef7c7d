-- Each product of each order, once.
SELECT DISTINCT order_id, product_id FROM ${silver_lines} WHERE product_id IS NOT NULL
