WITH files AS (
    SELECT file_id, headers.names, count(fields) AS record_count
    FROM ${export_headers} AS headers
    LEFT JOIN ${export_records} AS records USING (file_id)
    GROUP BY ALL
)
SELECT
    file_id,
    unnest(['file_has_rows', 'order_id_column_exists', 'minimum_row_count']) AS check_name,
    record_count,
    unnest([record_count > 0, list_contains(names, 'order_id'), record_count > 1000]) AS passed
FROM files
