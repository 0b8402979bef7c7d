SELECT table_name, row_count, column_count::BIGINT AS column_count, total_profit::DOUBLE AS total_profit
FROM (
    SELECT 'dim_customers', count(*), 11, sum(lifetime_profit::DECIMAL(18, 2)) FROM ${dim_customers}
    UNION ALL
    SELECT 'dim_products', count(*), 10, sum(total_profit_generated::DECIMAL(18, 2)) FROM ${dim_products}
    UNION ALL
    SELECT 'dim_geography', count(*), 10, sum(total_profit::DECIMAL(18, 2)) FROM ${dim_geography}
    UNION ALL
    SELECT 'fact_sales', count(*), 30, sum(profit::DECIMAL(18, 2)) FROM ${fact_sales}
    UNION ALL
    SELECT 'fact_profitability', count(*), 17, sum(total_profit::DECIMAL(18, 2)) FROM ${fact_profitability}
) AS gold (table_name, row_count, column_count, total_profit)
