SELECT customer_id, customer_name, segment, customer_lifespan_days FROM ${dim_customers}
