WITH lines AS (
    SELECT
        regexp_replace(product_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS id,
        product_name, category, sub_category,
        count(product_name) OVER (PARTITION BY id, product_name) AS name_votes,
        count(category) OVER (PARTITION BY id, category) AS category_votes,
        count(sub_category) OVER (PARTITION BY id, sub_category) AS sub_category_votes
    FROM ${silver_lines}
)
SELECT
    id AS product_id,
    first(product_name ORDER BY name_votes DESC, product_name) AS product_name,
    first(category ORDER BY category_votes DESC, category) AS category,
    first(sub_category ORDER BY sub_category_votes DESC, sub_category) AS sub_category,
    count(*) AS line_count,
    count(DISTINCT product_name) AS name_count
FROM lines
WHERE id != ''
GROUP BY id
