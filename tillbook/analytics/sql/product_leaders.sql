WITH products AS (
    SELECT
        order_year, region, category, product_id,
        coalesce(sum(sales), 0)::DOUBLE AS revenue,
        sum(profit)::DOUBLE AS profit,
        count(*) FILTER (is_loss_making) AS loss_lines
    FROM ${decimal_lines}
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    products.*,
    side,
    row_number() OVER (
        PARTITION BY order_year, region, category, side ORDER BY direction * profit DESC, product_id
    ) AS rank_no
FROM products
JOIN (VALUES ('best', 1), ('worst', -1)) AS sides (side, direction) ON sign(profit) = direction
QUALIFY rank_no <= 10
