WITH header_fields AS (
    SELECT file_id, generate_subscripts(names, 1) AS field_no, unnest(names) AS column_name
    FROM ${export_headers}
),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS cell, true AS is_cell
    FROM ${export_records}
)
SELECT
    file_id, field_no, column_name,
    CASE
        WHEN count(cell) = 0 THEN NULL
        WHEN count(try_cast(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT)) = count(cell) THEN 'bigint'
        WHEN bool_and(
            regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(cell AS DOUBLE))
        ) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count,
    count(is_cell) - count(cell) AS null_count,
    coalesce(inferred_type = 'bigint' AND bool_or(cell LIKE '0_%'), false) AS loses_zeros
FROM header_fields
LEFT JOIN cells USING (file_id, field_no)
GROUP BY file_id, field_no, column_name
