SELECT row_id, order_id, order_date, order_year, order_month FROM ${silver_lines}
