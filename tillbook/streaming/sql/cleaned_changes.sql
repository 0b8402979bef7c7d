-- Each change of the feed once, with its line cleaned.
WITH source_lines AS (SELECT DISTINCT * FROM order_line_updates)
SELECT * FROM ${lines_by_sql_rules}
