-- The branches' cleaned lines, each with the whole row that it was made from.
WITH source_lines AS (SELECT *, lines AS loaded FROM branch_order_lines AS lines WHERE order_id IS NOT NULL)
SELECT * FROM ${lines_by_frame_rules}
