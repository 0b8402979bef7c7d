SELECT
    city, state, region, country, postal_code,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers,
    sum(sales)::DOUBLE AS total_sales,
    sum(profit)::DOUBLE AS total_profit,
    round(sum(profit_margin_pct) * 100 / count(profit_margin_pct)) / 100 + 0.0 AS avg_profit_margin
FROM ${decimal_lines}
GROUP BY ALL
