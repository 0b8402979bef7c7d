WITH files AS (SELECT file_id, bool_and(passed) AS accepted FROM ${validate_raw} GROUP BY file_id),
records AS (
    SELECT
        file_id,
        fields[list_position(names, 'order_id')] AS order_id,
        try_cast(regexp_extract(
            fields[list_position(names, 'quantity')],
            '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1
        ) AS DOUBLE) AS quantity
    FROM ${export_records}
)
SELECT
    files.file_id,
    accepted,
    count(records.file_id) AS rows_loaded,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(try_cast(trunc(quantity) AS BIGINT)), 0)::BIGINT AS units
FROM files
LEFT JOIN records ON files.file_id = records.file_id AND accepted
GROUP BY ALL
