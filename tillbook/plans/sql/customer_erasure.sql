WITH buyers AS (
    SELECT *, regexp_replace(customer_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS buyer
    FROM raw_order_lines
),
expired AS (
    WITH source_lines AS (SELECT * FROM buyers)
    SELECT buyer, true AS gone FROM ${lines_by_sql_rules}
    GROUP BY buyer
    HAVING max(order_date) < DATE '2023-01-01'
),
erased AS (
    SELECT * EXCLUDE (buyer, gone) REPLACE (
        if(gone, NULL, customer_id) AS customer_id,
        if(gone, NULL, customer_name) AS customer_name,
        if(gone, NULL, city) AS city,
        if(gone, NULL, postal_code) AS postal_code
    )
    FROM buyers
    LEFT JOIN expired USING (buyer)
)
SELECT table_name, row_id, order_id, customer_id, customer_name, city, postal_code, state, sales
FROM (
    WITH raw_order_lines AS (SELECT * FROM erased)
    SELECT 'stg_orders' AS table_name, * EXCLUDE (order_date, ship_date) FROM raw_order_lines
    UNION ALL BY NAME
    SELECT 'orders_cleaned' AS table_name, * FROM ${silver_lines}
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, * FROM ${fact_sales}
)
