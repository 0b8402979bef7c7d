WITH totals AS (
    SELECT coalesce(sum(COLUMNS('data_lines|bronze_rows|silver_rows')), 0)::BIGINT AS "\0"
    FROM ${refresh_file_ledger}
),
loads (table_name, rows_read, rows_loaded, names) AS (
    SELECT
        'bronze.staging_raw_data', data_lines, bronze_rows,
        'row_id,order_id,order_date,ship_date,ship_mode,customer_id,customer_name,'
            || 'segment,country,city,state,postal_code,region,product_id,category,'
            || 'sub_category,product_name,sales,quantity,discount,profit'
    FROM totals
    UNION ALL
    SELECT
        'silver.order_lines', bronze_rows, silver_rows,
        'row_id,order_id,order_date,ship_date,ship_mode,customer_id,customer_name,'
            || 'segment,country,city,state,postal_code,region,product_id,category,'
            || 'sub_category,product_name,quantity,sales,discount,profit,days_to_ship,'
            || 'profit_margin_pct,discounted_sales,is_loss_making,shipping_speed,order_year,'
            || 'order_month,order_year_month,loaded_at'
    FROM totals
)
SELECT
    table_name, rows_read, rows_read - rows_loaded AS rows_removed, rows_loaded,
    if(rows_loaded > 0, names, NULL) AS columns_loaded
FROM loads
