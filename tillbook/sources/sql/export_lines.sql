-- Every archived line with its unquoted fields, which are null for an empty or badly quoted line.
WITH decoded AS (
    SELECT
        file_id,
        line_no,
        line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        array_to_string(list_transform(
            regexp_extract_all(line_bytes::VARCHAR, '\\x..|[^\\]+'),
            lambda run: if(run[1] = '\', chr(try_cast('0' || run[2:] AS INTEGER)), run)
        ), '') AS line
    FROM order_csv_lines
)
SELECT
    *,
    CASE WHEN line != '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        )
    END AS fields
FROM decoded
