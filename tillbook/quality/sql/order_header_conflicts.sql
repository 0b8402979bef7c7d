SELECT
    order_id, column_name,
    count(DISTINCT cell) AS value_count,
    min(cell) AS min_value,
    max(cell) AS max_value,
    count(*) AS line_count
FROM (
    SELECT
        order_id,
        unnest(['customer_id', 'order_date', 'ship_mode', 'postal_code']) AS column_name,
        unnest([customer_id, order_date::VARCHAR, ship_mode, postal_code]) AS cell
    FROM ${silver_lines}
)
GROUP BY ALL
HAVING value_count > 1
