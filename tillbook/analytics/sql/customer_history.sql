WITH states AS (
    SELECT DISTINCT ON (customer_id, order_date) customer_id, customer_name, segment, order_date AS valid_from
    FROM ${customer_lines}
    ORDER BY row_id DESC NULLS LAST, customer_name DESC NULLS LAST, segment DESC NULLS LAST
),
starts AS (
    SELECT * FROM states
    QUALIFY [customer_name, segment] IS DISTINCT FROM
        lag([customer_name, segment]) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT
    *,
    row_number() OVER timeline AS version_no,
    lead(valid_from) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from)
