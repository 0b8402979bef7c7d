WITH lines AS (SELECT * FROM ${customer_lines}),
customers AS (SELECT list(DISTINCT first_day) AS visits, min(first_day) AS joined FROM lines GROUP BY customer_id),
months AS (SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE AS m FROM lines),
states AS (
    SELECT m, joined, m IN visits AS is_active, (m - INTERVAL 1 MONTH)::DATE IN visits AS was_active
    FROM months, customers
)
SELECT
    strftime(m, '%Y-%m') AS order_year_month,
    count(*) FILTER (is_active) AS active_customers,
    count(*) FILTER (joined = m) AS new_customers,
    count(*) FILTER (is_active AND was_active) AS retained_customers,
    count(*) FILTER (is_active AND NOT was_active AND joined < m) AS returned_customers,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM states
GROUP BY m
