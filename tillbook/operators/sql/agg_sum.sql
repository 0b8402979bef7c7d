SELECT
    order_year, order_year_month, region, category, sub_category, segment, shipping_speed,
    total_units_sold, total_revenue, total_profit, total_discount_given
FROM ${fact_profitability}
