-- The restated lines that have an order id and an order date, cleaned.
WITH source_lines AS (SELECT * FROM restated_order_lines WHERE order_id IS NOT NULL)
SELECT * FROM ${lines_by_sql_rules} WHERE order_date IS NOT NULL
