-- Bronze with the lines of the restated months in place of the loaded ones.
WITH loaded_lines AS (SELECT * FROM ${traced_silver_lines}),
restated AS (
    WITH raw_order_lines AS (SELECT * FROM restated_order_lines)
    SELECT * FROM ${traced_silver_lines} WHERE order_date IS NOT NULL
)
SELECT unnest(loaded) FROM loaded_lines ANTI JOIN restated USING (order_year_month)
UNION ALL
SELECT unnest(loaded) FROM restated
