SELECT
    customer_id,
    count(*) AS line_count,
    count(*) FILTER (is_loss_making) AS loss_lines,
    coalesce(sum(sales::DECIMAL(18, 2)), 0)::DOUBLE AS lifetime_sales,
    coalesce(sum(profit::DECIMAL(18, 2)), 0)::DOUBLE AS lifetime_profit
FROM ${silver_upsert}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
