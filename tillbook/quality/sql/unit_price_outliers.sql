WITH priced AS (
    SELECT row_id, order_id, product_id, sales / quantity AS unit_price
    FROM ${silver_lines}
    WHERE sales > 0 AND quantity > 0
),
products AS (
    SELECT product_id, count(*) AS n, list(unit_price ORDER BY unit_price) AS prices
    FROM priced
    GROUP BY product_id
),
medians AS (
    SELECT product_id, (prices[(n + 1) // 2] + prices[n // 2 + 1]) / 2 AS median_price
    FROM products
    WHERE n >= 5
)
SELECT *, unit_price / median_price AS price_ratio
FROM priced
JOIN medians USING (product_id)
WHERE price_ratio > 4 OR price_ratio < 0.25
