-- Every record of every file, with missing values as null.
SELECT
    file_id,
    line_no,
    names,
    list_transform(
        fields, lambda field: if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN'), NULL, field)
    ) AS fields
FROM ${export_lines} AS lines
JOIN ${export_headers} AS headers USING (file_id)
WHERE NOT is_header AND len(lines.fields) = len(names)
