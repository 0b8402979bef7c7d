WITH accepted AS (SELECT * FROM ${accepted_records}),
records AS (
    SELECT *, line_no AS record_no FROM ${export_records} AS exported SEMI JOIN accepted USING (file_id)
),
extra AS (
    SELECT coalesce(list(name ORDER BY name), []) AS extra_names
    FROM (SELECT DISTINCT unnest(names) AS name FROM records)
    WHERE name != '' AND name NOT IN (SELECT column_name FROM (DESCRIBE SELECT * FROM raw_order_lines))
)
SELECT
    accepted.* EXCLUDE (record_no, file_id),
    coalesce(array_to_string(
        [concat(name, '=', fields[list_position(names, name)]) FOR name IN extra_names], '|'
    ), '') AS extras
FROM accepted
JOIN records USING (file_id, record_no), extra
