SELECT
    grouping(order_year, region, category, segment) AS rolled_up,
    order_year, region, category, segment,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers,
    coalesce(sum(sales), 0)::DOUBLE AS revenue,
    coalesce(sum(profit), 0)::DOUBLE AS profit,
    coalesce(sum(profit), 0)::DOUBLE / nullif(revenue, 0) * 100 AS margin_pct,
    count(*) FILTER (is_loss_making) AS loss_lines
FROM ${decimal_lines}
GROUP BY CUBE (order_year, region, category, segment)
HAVING count(*) > 0
