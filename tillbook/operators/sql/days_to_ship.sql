SELECT row_id, order_id, order_date, ship_date, days_to_ship FROM ${silver_lines}
