WITH backfilled AS (SELECT * FROM ${backfilled_bronze_lines}),
releases AS (
    SELECT 1::BIGINT AS release_no, * FROM ${gold_build}
    UNION ALL
    SELECT 2, * FROM (WITH raw_order_lines AS (SELECT * FROM backfilled) SELECT * FROM ${gold_build})
),
moments (moment, shown) AS (
    VALUES ('published', 1), ('interrupted', 1), ('replaced', 2), ('rolled_back', 1)
)
SELECT moment, table_name, release_no, row_count, total_profit
FROM moments
JOIN releases ON release_no = shown
