SELECT *, count(*) AS row_count
FROM (
    SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, customer_id AS id_value
    FROM ${dim_customers}
    UNION ALL
    SELECT 'dim_products', 'product_id', product_id FROM ${dim_products}
)
WHERE id_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
