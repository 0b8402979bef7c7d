WITH products AS (
    SELECT
        product_id,
        sum(sales) AS sold,
        row_number() OVER ranking AS rank_no,
        sum(sum(sales)) OVER ranking AS so_far,
        sum(sum(sales)) OVER () AS overall
    FROM ${decimal_lines}
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING sum(sales) > 0
    WINDOW ranking AS (ORDER BY sum(sales) DESC, product_id)
)
SELECT
    product_id,
    sold::DOUBLE AS revenue,
    rank_no,
    so_far / overall AS cumulative_share,
    CASE WHEN so_far - sold < 0.8 * overall THEN 'A' WHEN so_far - sold < 0.95 * overall THEN 'B' ELSE 'C' END
        AS abc_class
FROM products
