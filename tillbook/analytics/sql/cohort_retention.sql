WITH lines AS (
    SELECT
        customer_id,
        sales,
        min(first_day) OVER (PARTITION BY customer_id) AS cohort,
        date_diff('month', cohort, first_day) AS months_since,
        date_diff('month', cohort, max(first_day) OVER ()) AS months_seen
    FROM ${customer_lines}
),
grid AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size, unnest(range(max(months_seen) + 1)) AS months_since
    FROM lines
    GROUP BY cohort
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(sales), 0)::DOUBLE AS revenue,
    coalesce(sum(sum(sales)) OVER (PARTITION BY cohort ORDER BY months_since), 0)::DOUBLE AS cumulative_revenue
FROM grid
LEFT JOIN lines USING (cohort, months_since)
GROUP BY cohort, months_since, cohort_size
