SELECT row_id, order_id, days_to_ship, shipping_speed FROM ${silver_lines}
