WITH source_lines AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line_no FROM raw_order_lines WHERE order_id IS NOT NULL
),
both_ways AS (
    SELECT * FROM ${lines_by_sql_rules} UNION ALL BY NAME SELECT * FROM ${lines_by_frame_rules}
),
cells AS (
    SELECT *, regexp_matches(column_name, 'sales|discount|profit') AS is_double
    FROM (SELECT COLUMNS(*)::VARCHAR FROM both_ways)
    UNPIVOT INCLUDE NULLS (shown FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
),
compared AS (SELECT line_no, column_name, is_double, list(shown) AS pair FROM cells GROUP BY ALL)
SELECT
    column_name,
    count(*) AS compared_rows,
    count(*) FILTER (pair[1] IS DISTINCT FROM pair[2]) AS differing_rows,
    max(coalesce(abs(try_cast(pair[1] AS DECIMAL(17, 4)) - try_cast(pair[2] AS DECIMAL(17, 4))), 0))
        FILTER (is_double)::DOUBLE AS max_abs_difference
FROM compared
GROUP BY column_name
