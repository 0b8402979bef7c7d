WITH accepted AS (SELECT * FROM ${accepted_records}),
cleaned_lines AS (
    WITH raw_order_lines AS (SELECT * FROM accepted) SELECT * FROM ${silver_lines}
),
gate AS (SELECT count(*) > 1000 AND bool_and(failed_checks = '') AS passed FROM ${checked_lines}),
delivered AS (
    SELECT file_id, count(*) - 1 AS data_lines, count(*) FILTER (line = '' AND NOT is_header) AS empty_lines
    FROM ${export_lines}
    GROUP BY ALL
),
malformed AS (SELECT file_id, count(*) AS malformed FROM ${csv_malformed_lines} GROUP BY ALL),
stored AS (SELECT file_id, count(*) AS loaded, count(order_id) AS kept FROM accepted GROUP BY ALL),
verdicts AS (
    SELECT file_id, record_count, concat_ws(
        ',',
        max(check_name) FILTER (NOT passed AND check_name = 'file_has_rows'),
        max(check_name) FILTER (NOT passed AND check_name = 'order_id_column_exists'),
        max(check_name) FILTER (NOT passed AND check_name = 'minimum_row_count')
    ) AS failed_checks
    FROM ${validate_raw}
    GROUP BY ALL
),
expected AS (SELECT list(column_name) AS wanted FROM (DESCRIBE SELECT * FROM raw_order_lines))
SELECT
    file_id, data_lines, empty_lines,
    coalesce(malformed, 0) AS malformed_lines,
    if(failed_checks = '', 0, record_count) AS rejected_rows,
    coalesce(loaded, 0) AS bronze_rows,
    coalesce(loaded - kept, 0) AS removed_rows,
    if(gate.passed, coalesce(kept, 0), 0) AS silver_rows,
    failed_checks,
    if(failed_checks = '', array_to_string([c FOR c IN wanted IF c IN names], ','), '') AS columns_loaded
FROM delivered
JOIN verdicts USING (file_id)
JOIN ${export_headers} AS headers USING (file_id)
LEFT JOIN malformed USING (file_id)
LEFT JOIN stored USING (file_id), gate, expected
