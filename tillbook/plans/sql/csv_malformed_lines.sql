SELECT
    file_id,
    line_no,
    CASE
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        ELSE 'too_many_fields'
    END AS reason,
    len(fields) AS field_count,
    line AS line_text
FROM ${export_lines} AS lines
JOIN ${export_headers} AS headers USING (file_id)
WHERE NOT is_header AND line != '' AND len(fields) IS DISTINCT FROM len(names)
