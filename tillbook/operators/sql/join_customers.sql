SELECT row_id, order_id, customer_id, total_orders AS customer_total_orders
FROM ${silver_lines} AS lines
LEFT JOIN ${dim_customers} AS customers USING (customer_id)
