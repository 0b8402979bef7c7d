SELECT
    region,
    order_year_month,
    sum(sales::DECIMAL(18, 2))::DOUBLE AS month_revenue,
    sum(sum(sales::DECIMAL(18, 2))) OVER so_far::DOUBLE AS running_revenue
FROM ${fact_sales}
GROUP BY region, order_year_month
WINDOW so_far AS (PARTITION BY region ORDER BY order_year_month NULLS FIRST)
