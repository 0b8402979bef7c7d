WITH source_lines AS (SELECT * FROM branch_order_lines),
cleaned_lines AS (SELECT * FROM ${lines_by_frame_rules})
SELECT
    if(failed_checks = '', 'silver', 'quarantine') AS destination, failed_checks,
    row_id, order_id, order_date, ship_date, customer_id, product_id, quantity, sales, discount, profit
FROM ${checked_lines}
