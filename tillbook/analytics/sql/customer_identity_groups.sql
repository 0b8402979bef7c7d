WITH RECURSIVE buyers AS MATERIALIZED (
    SELECT DISTINCT
        customer_id,
        regexp_replace(customer_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare_id,
        nullif(customer_name, '') AS customer_name,
        nullif(postal_code, '') AS postal_code
    FROM ${silver_lines}
    WHERE customer_id IS NOT NULL
),
links (customer_id, other) AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT a.customer_id, b.customer_id FROM buyers AS a JOIN buyers AS b USING (bare_id)
        UNION ALL
        SELECT a.customer_id, b.customer_id FROM buyers AS a JOIN buyers AS b USING (customer_name, postal_code)
    )
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.customer_id, links.other FROM reached JOIN links ON reached.other = links.customer_id
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
