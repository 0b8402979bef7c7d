-- The figures of loading source_lines, cleaned as cleaned_lines, into an empty silver table.
WITH gate AS (
    SELECT coalesce(string_agg(check_name, ',' ORDER BY check_no) FILTER (NOT passed), '') AS failed_checks
    FROM ${cleaned_gate}
),
source AS (SELECT count(*) AS rows_read, count(*) - count(order_id) AS rows_removed FROM source_lines),
loaded AS (
    SELECT
        count(*) AS rows_loaded,
        count(*) AS stored_rows,
        coalesce(sum(sales::DECIMAL(18, 2)), 0)::DOUBLE AS stored_sales
    FROM cleaned_lines
    WHERE (SELECT failed_checks = '' FROM gate)
)
SELECT * FROM source POSITIONAL JOIN gate POSITIONAL JOIN loaded
