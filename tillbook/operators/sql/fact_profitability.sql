WITH grouped AS (
    SELECT
        order_year, order_year_month, region, category, sub_category, segment, shipping_speed,
        count(DISTINCT order_id) AS total_orders,
        sum(quantity)::BIGINT AS total_units_sold,
        sum(sales::DECIMAL(18, 2))::DOUBLE AS total_revenue,
        sum(discounted_sales::DECIMAL(18, 2))::DOUBLE AS total_discounted_revenue,
        sum(profit::DECIMAL(18, 2))::DOUBLE AS total_profit,
        round(sum(profit_margin_pct::DECIMAL(18, 2)) * 100 / count(profit_margin_pct)) / 100 + 0.0
            AS avg_profit_margin,
        round(sum(discount::DECIMAL(18, 4)), 2)::DOUBLE AS total_discount_given,
        round(sum(days_to_ship) * 10 / count(days_to_ship)) / 10 + 0.0 AS avg_days_to_ship,
        count(*) FILTER (is_loss_making) AS loss_making_orders
    FROM ${fact_sales}
    GROUP BY ALL
)
SELECT
    *,
    sum(total_revenue::DECIMAL(18, 2)) OVER (
        PARTITION BY region
        ORDER BY
            order_year_month NULLS FIRST, category NULLS FIRST, sub_category NULLS FIRST,
            segment NULLS FIRST, shipping_speed
    )::DOUBLE AS running_revenue_by_region
FROM grouped
