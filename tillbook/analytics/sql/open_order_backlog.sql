SELECT
    region,
    order_date + age::INTEGER AS report_date,
    count(*) AS open_lines,
    count(DISTINCT order_id) AS open_orders,
    coalesce(sum(sales), 0)::DOUBLE AS open_sales,
    max(age) AS oldest_days
FROM (SELECT *, unnest(range(days_to_ship)) AS age FROM ${decimal_lines})
GROUP BY ALL
