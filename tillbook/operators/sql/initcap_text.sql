SELECT
    row_id, order_id,
    loaded.ship_mode AS raw_ship_mode,
    loaded.customer_name AS raw_customer_name,
    loaded.segment AS raw_segment,
    loaded.city AS raw_city,
    loaded.state AS raw_state,
    loaded.category AS raw_category,
    loaded.sub_category AS raw_sub_category,
    ship_mode, customer_name, segment, city, state, category, sub_category
FROM ${traced_silver_lines}
