-- The seven checks of the cleaned gate on cleaned_lines, numbered in their order.
WITH tallies AS (
    SELECT check_name, count(*) FILTER (fails) AS failing_rows
    FROM (SELECT unnest(checks, recursive := true) FROM ${checked_lines})
    GROUP BY check_name
)
SELECT
    check_no,
    check_name,
    (SELECT count(*) FROM cleaned_lines) AS checked_rows,
    if(check_no < 7, coalesce(failing_rows, 0), NULL) AS failing_rows,
    if(check_no < 7, coalesce(failing_rows, 0) = 0, (SELECT count(*) FROM cleaned_lines) > 1000) AS passed
FROM (
    VALUES
        (1, 'no_null_order_ids'), (2, 'no_negative_sales'), (3, 'no_negative_quantity'),
        (4, 'valid_dates'), (5, 'valid_discount_range'), (6, 'days_to_ship_positive'),
        (7, 'row_count_above_minimum')
) AS gate (check_no, check_name)
LEFT JOIN tallies USING (check_name)
