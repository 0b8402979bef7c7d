-- The rows of source_lines with numbers and dates read from text, and the source row beside them.
WITH stripped AS (
    SELECT
        * EXCLUDE (row_id, quantity, sales, discount, profit, order_date, ship_date),
        source_lines AS source_row,
        regexp_replace(
            COLUMNS('^(row_id|quantity|sales|discount|profit|order_date|ship_date)$')::VARCHAR,
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        ) AS "\1"
    FROM source_lines
),
well_formed AS (
    SELECT
        * EXCLUDE (row_id, quantity, sales, discount, profit, order_date, ship_date),
        try_cast(regexp_extract(
            COLUMNS('^(row_id|quantity|sales|discount|profit)$'),
            '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
        ) AS DOUBLE) AS "\1",
        try_strptime(regexp_extract(
            COLUMNS('^(order_date|ship_date)$'),
            '^(\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?)([ T]([01]?\d|2[0-3])(:[0-5]\d){1,2})?$', 1
        ), ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS "\1",
        try_cast(regexp_extract(stripped.row_id, '^([+-]?\d+)(\.\d*)?$', 1) AS BIGINT) AS row_id_digits
    FROM stripped
)
SELECT * EXCLUDE (row_id_digits) REPLACE (
    coalesce(row_id_digits, try_cast(trunc(row_id) AS BIGINT)) AS row_id,
    try_cast(trunc(quantity) AS BIGINT) AS quantity,
    if(isfinite(sales), sales, NULL) AS sales,
    if(isfinite(discount), discount, NULL) AS discount,
    if(isfinite(profit), profit, NULL) AS profit
)
FROM well_formed
