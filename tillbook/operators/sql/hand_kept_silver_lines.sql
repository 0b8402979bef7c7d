-- The branches' lines under the frame rules, without their load time.
WITH source_lines AS (SELECT * FROM branch_order_lines WHERE order_id IS NOT NULL)
SELECT * FROM ${lines_by_frame_rules}
