SELECT * FROM raw_order_lines WHERE order_id IS NOT NULL
