WITH names AS (
    SELECT product_id, list_distinct(regexp_extract_all(lower(product_name), '[\pL\p{Nd}]+')) AS words
    FROM ${product_master}
),
uses AS (SELECT product_id, len(words) AS size, unnest(words) AS word FROM names)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS shared_words,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM uses AS a
JOIN uses AS b ON a.word = b.word AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
