WITH customers AS (
    SELECT
        customer_id,
        max(max(order_date)) OVER () - max(order_date) AS recency_days,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(sales), 0)::DOUBLE AS monetary
    FROM ${customer_lines}
    GROUP BY customer_id
)
SELECT
    *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
FROM customers
