WITH ids AS (
    SELECT
        'customer' AS dimension,
        customer_id AS id_value,
        count(DISTINCT [customer_name, segment]) AS variants,
        concat_ws(
            ',',
            if(count(DISTINCT [customer_name]) > 1, 'customer_name', NULL),
            if(count(DISTINCT [segment]) > 1, 'segment', NULL)
        ) AS differing_columns,
        count(*) AS line_count,
        coalesce(sum(sales), 0) AS sales
    FROM ${decimal_lines}
    GROUP BY customer_id
    UNION ALL
    SELECT
        'product',
        product_id,
        count(DISTINCT [product_name, category, sub_category]),
        concat_ws(
            ',',
            if(count(DISTINCT [product_name]) > 1, 'product_name', NULL),
            if(count(DISTINCT [category]) > 1, 'category', NULL),
            if(count(DISTINCT [sub_category]) > 1, 'sub_category', NULL)
        ),
        count(*),
        coalesce(sum(sales), 0)
    FROM ${decimal_lines}
    GROUP BY product_id
)
SELECT
    * EXCLUDE (sales),
    line_count * (variants - 1) AS extra_lines,
    (sales * (variants - 1))::DOUBLE AS extra_sales
FROM ids
WHERE id_value IS NOT NULL AND variants > 1
