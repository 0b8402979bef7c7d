SELECT lines.*, customers.total_orders AS customer_total_orders
FROM ${silver_lines} AS lines
LEFT JOIN ${dim_customers} AS customers USING (customer_id)
LEFT JOIN ${dim_products} AS products USING (product_id)
