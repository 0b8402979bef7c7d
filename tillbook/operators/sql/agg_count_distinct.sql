SELECT city, state, region, country, postal_code, total_orders, unique_customers FROM ${dim_geography}
