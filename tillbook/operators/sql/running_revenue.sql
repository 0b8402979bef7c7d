SELECT
    order_year, order_year_month, region, category, sub_category, segment, shipping_speed,
    total_revenue, running_revenue_by_region
FROM ${fact_profitability}
