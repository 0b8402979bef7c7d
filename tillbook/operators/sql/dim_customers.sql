SELECT
    customer_id, customer_name, segment,
    count(DISTINCT order_id) AS total_orders,
    sum(sales)::DOUBLE AS lifetime_sales,
    sum(profit)::DOUBLE AS lifetime_profit,
    round(sum(profit_margin_pct) * 100 / count(profit_margin_pct)) / 100 + 0.0 AS avg_profit_margin,
    count(*) FILTER (is_loss_making) AS loss_making_orders,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    last_order_date - first_order_date AS customer_lifespan_days
FROM ${decimal_lines}
GROUP BY ALL
