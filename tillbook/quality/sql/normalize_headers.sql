WITH headers AS (SELECT * FROM ${export_headers}),
expected AS (
    SELECT file_id, column_name FROM headers, (DESCRIBE SELECT * FROM raw_order_lines)
),
found AS (
    SELECT
        file_id,
        generate_subscripts(names, 1) AS field_no,
        unnest(raw_names) AS raw_name,
        unnest(names) AS column_name
    FROM headers
)
SELECT
    file_id, field_no, raw_name, column_name,
    CASE
        WHEN field_no IS NULL THEN 'missing'
        WHEN field_no > min(field_no) OVER (PARTITION BY file_id, column_name) THEN 'repeated'
        WHEN expected.column_name IS NULL THEN 'extra'
        ELSE 'expected'
    END AS status
FROM found
FULL JOIN expected USING (file_id, column_name)
