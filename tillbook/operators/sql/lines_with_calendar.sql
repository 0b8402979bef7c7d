-- The rows of dated_lines with the columns that follow from their two dates.
SELECT
    *,
    ship_date - order_date AS days_to_ship,
    CASE
        WHEN days_to_ship IS NULL OR days_to_ship > 5 THEN 'Slow'
        WHEN days_to_ship > 2 THEN 'Standard'
        WHEN days_to_ship != 0 THEN 'Fast'
        ELSE 'Same Day'
    END AS shipping_speed,
    year(order_date) AS order_year,
    month(order_date) AS order_month,
    strftime(order_date, '%Y-%m') AS order_year_month
FROM dated_lines
