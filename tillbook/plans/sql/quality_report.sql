WITH not_null_tests (table_name, column_name) AS (
    VALUES
        ('stg_orders', 'order_id'),
        ('orders_cleaned', 'order_id'), ('orders_cleaned', 'order_date'), ('orders_cleaned', 'sales'),
        ('orders_cleaned', 'profit_margin_pct'), ('orders_cleaned', 'days_to_ship'),
        ('dim_customers', 'customer_id'), ('dim_products', 'product_id'),
        ('dim_geography', 'city'), ('dim_geography', 'state'),
        ('fact_sales', 'order_id'), ('fact_profitability', 'total_revenue')
),
failures AS (
    SELECT table_name, column_name, 'not_null' AS check_name, count(*) FILTER (is_missing) AS failures
    FROM not_null_tests
    LEFT JOIN ${tested_values} AS tested USING (table_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'dim_customers', 'customer_id', 'unique', count(*)
    FROM ${check_unique}
    WHERE table_name = 'dim_customers'
    UNION ALL
    SELECT 'dim_products', 'product_id', 'unique', count(*)
    FROM ${check_unique}
    WHERE table_name = 'dim_products'
    UNION ALL
    SELECT 'orders_cleaned', 'profit_margin_pct', 'margin_range', count(*) FROM ${check_margin_range}
)
SELECT *, failures = 0 AS passed FROM failures
