SELECT
    order_year, order_year_month, region, category, sub_category, segment, shipping_speed,
    avg_profit_margin, avg_days_to_ship
FROM ${fact_profitability}
