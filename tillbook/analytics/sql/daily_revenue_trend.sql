WITH lines AS (SELECT region, category, order_date, sales FROM ${decimal_lines} WHERE order_date IS NOT NULL),
every_day AS (
    SELECT region, category, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE, 0
    FROM lines
    GROUP BY region, category
),
daily AS (
    SELECT region, category, order_date AS report_date, sum(sales) AS sales
    FROM (FROM lines UNION ALL FROM every_day)
    GROUP BY ALL
)
SELECT
    region, category, report_date,
    sales::DOUBLE AS revenue,
    avg(sales) OVER (series ROWS 6 PRECEDING) AS avg_7d,
    avg(sales) OVER (series ROWS 27 PRECEDING) AS avg_28d
FROM daily
WINDOW series AS (PARTITION BY region, category ORDER BY report_date)
