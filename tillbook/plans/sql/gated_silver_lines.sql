-- Bronze under the frame rules if that passes the cleaned gate, without the load time.
WITH source_lines AS (SELECT * FROM raw_order_lines WHERE order_id IS NOT NULL),
cleaned_lines AS (SELECT * FROM ${lines_by_frame_rules})
SELECT * FROM cleaned_lines WHERE (SELECT bool_and(passed) FROM ${cleaned_gate})
