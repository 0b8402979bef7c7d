SELECT customer_id, customer_name, segment, first_order_date, last_order_date FROM ${dim_customers}
