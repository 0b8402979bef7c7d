WITH backfilled AS (SELECT * FROM ${backfilled_bronze_lines}),
changed AS (WITH raw_order_lines AS (SELECT * FROM backfilled) SELECT * FROM ${changed_bronze_lines})
SELECT * FROM (WITH raw_order_lines AS (SELECT * FROM changed) SELECT * FROM ${fact_sales})
