WITH cells AS (
    SELECT *, column_name NOT IN ('row_id', 'sales', 'quantity', 'discount', 'profit') AS is_text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_lines)
    UNPIVOT INCLUDE NULLS (shown FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT
        column_name,
        is_text,
        CASE
            WHEN is_text THEN shown
            WHEN shown = '-0.0' THEN '0.0'
            WHEN isfinite(try_cast(shown AS DOUBLE)) THEN shown
        END AS cell,
        count(*) AS n
    FROM cells
    GROUP BY ALL
)
SELECT
    column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
    count(cell) AS distinct_count,
    max(if(cell IS NULL, 0, n)) AS top_count,
    sum(if(regexp_matches(cell, '^[\t-\r\x85\pZ]|[\t-\r\x85\pZ]$'), n, 0)) FILTER (is_text)::BIGINT
        AS padded_count,
    max(length(cell)) FILTER (is_text) AS max_length,
    min(try_cast(cell AS DOUBLE)) FILTER (NOT is_text) AS min_number,
    max(try_cast(cell AS DOUBLE)) FILTER (NOT is_text) AS max_number
FROM counted
GROUP BY column_name
