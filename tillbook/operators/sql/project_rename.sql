SELECT customer_id, total_orders AS customer_total_orders FROM ${dim_customers}
