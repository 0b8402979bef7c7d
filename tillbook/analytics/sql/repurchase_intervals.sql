WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM ${customer_lines})
)
SELECT
    customer_id,
    count(*) AS order_days,
    avg(gap) AS avg_gap_days,
    median(gap) AS median_gap_days,
    max(gap) AS max_gap_days,
    max(max(order_date)) OVER () - max(order_date) AS days_since_last,
    coalesce(days_since_last > 2 * median_gap_days, false) AS is_overdue
FROM gaps
GROUP BY customer_id
