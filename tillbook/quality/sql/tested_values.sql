-- One row for each row of a model and each of its columns that must not be null.
WITH models AS (
    SELECT 'stg_orders' AS table_name, [row_id::VARCHAR] AS keys, MAP {'order_id': order_id IS NULL} AS tested
    FROM raw_order_lines
    UNION ALL
    SELECT 'orders_cleaned', [row_id::VARCHAR], MAP {
        'order_id': order_id IS NULL,
        'order_date': order_date IS NULL,
        'sales': sales IS NULL,
        'profit_margin_pct': profit_margin_pct IS NULL,
        'days_to_ship': days_to_ship IS NULL
    }
    FROM ${silver_lines}
    UNION ALL
    SELECT 'dim_customers', [customer_id, customer_name, segment], MAP {'customer_id': customer_id IS NULL}
    FROM ${dim_customers}
    UNION ALL
    SELECT
        'dim_products',
        [product_id, product_name, category, sub_category],
        MAP {'product_id': product_id IS NULL}
    FROM ${dim_products}
    UNION ALL
    SELECT
        'dim_geography',
        [city, state, region, country, postal_code],
        MAP {'city': city IS NULL, 'state': state IS NULL}
    FROM ${dim_geography}
    UNION ALL
    SELECT 'fact_sales', [row_id::VARCHAR], MAP {'order_id': order_id IS NULL}
    FROM ${fact_sales}
    UNION ALL
    SELECT
        'fact_profitability',
        [order_year::VARCHAR, order_year_month, region, category, sub_category, segment, shipping_speed],
        MAP {'total_revenue': total_revenue IS NULL}
    FROM ${fact_profitability}
)
SELECT
    table_name,
    unnest(map_keys(tested)) AS column_name,
    array_to_string([coalesce(part, '') FOR part IN keys], '|') AS row_key,
    unnest(map_values(tested)) AS is_missing
FROM models
