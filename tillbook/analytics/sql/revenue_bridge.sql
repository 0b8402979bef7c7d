WITH sold AS (
    SELECT [sub_category] AS class, product_id, order_year, sum(sales) AS r, sum(quantity)::DOUBLE AS q
    FROM ${decimal_lines}
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL AND quantity > 0
    GROUP BY ALL
),
earlier AS (SELECT class, product_id, order_year + 1 AS order_year, r AS r0, q AS q0 FROM sold)
SELECT
    class[1] AS sub_category,
    order_year,
    coalesce(sum(r0), 0)::DOUBLE AS prior_revenue,
    coalesce(sum(r), 0)::DOUBLE AS revenue,
    coalesce(sum((q - q0) * r0 / q0), 0) AS volume_effect,
    coalesce(sum(r - q * r0 / q0), 0) AS price_effect,
    coalesce(sum(r) FILTER (r0 IS NULL), 0)::DOUBLE AS new_effect,
    coalesce(sum(-r0) FILTER (r IS NULL), 0)::DOUBLE AS lost_effect
FROM sold
FULL JOIN earlier USING (class, product_id, order_year)
WHERE order_year IN (SELECT order_year FROM sold INTERSECT SELECT order_year FROM earlier)
GROUP BY ALL
