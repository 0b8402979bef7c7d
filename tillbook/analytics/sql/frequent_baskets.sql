WITH RECURSIVE members AS MATERIALIZED (
    SELECT *, count(DISTINCT order_id) OVER () AS baskets FROM ${basket_members}
),
occurrences AS (
    SELECT DISTINCT order_id, []::VARCHAR[] AS products, baskets FROM members
    UNION ALL
    SELECT order_id, list_append(products, product_id), baskets
    FROM occurrences
    JOIN members USING (order_id, baskets)
    WHERE products = [] OR product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= greatest(5, baskets / 2000)
)
SELECT
    array_to_string(products, ',') AS product_ids,
    len(products) AS set_size,
    count(*) AS order_count,
    count(*) / baskets AS support
FROM occurrences
WHERE len(products) >= 2
GROUP BY products, baskets
