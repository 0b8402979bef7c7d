WITH visits AS (SELECT DISTINCT region, customer_id, order_date FROM ${customer_lines}),
calendar AS (
    SELECT
        region,
        unnest(generate_series(min(order_date), (SELECT max(order_date) FROM visits), INTERVAL 1 DAY))::DATE
            AS report_date
    FROM visits
    GROUP BY region
)
SELECT
    calendar.region,
    report_date,
    count(DISTINCT customer_id) FILTER (order_date > report_date - 30) AS active_30d,
    count(DISTINCT customer_id) AS active_365d
FROM calendar
LEFT JOIN visits
    ON calendar.region IS NOT DISTINCT FROM visits.region
    AND order_date BETWEEN report_date - 364 AND report_date
GROUP BY ALL
