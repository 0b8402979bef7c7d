-- The silver lines that feed gold, without their load time.
WITH source_lines AS (SELECT * FROM raw_order_lines WHERE order_id IS NOT NULL)
SELECT * FROM ${lines_by_sql_rules}
