WITH first_load AS (
    WITH source_lines AS (SELECT * FROM raw_order_lines),
    cleaned_lines AS (SELECT * FROM ${lines_by_frame_rules} WHERE order_id IS NOT NULL)
    SELECT 1::BIGINT AS load_no, * FROM ${load_figures}
),
second_load AS (
    WITH source_lines AS (SELECT * FROM branch_order_lines),
    cleaned_lines AS (SELECT * FROM ${hand_kept_silver_lines})
    SELECT 2::BIGINT AS load_no, * FROM ${load_figures}
)
SELECT * FROM first_load
UNION ALL
SELECT * REPLACE (
    if(failed_checks = '', stored_rows, (SELECT stored_rows FROM first_load)) AS stored_rows,
    if(failed_checks = '', stored_sales, (SELECT stored_sales FROM first_load)) AS stored_sales
)
FROM second_load
