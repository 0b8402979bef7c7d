WITH changed AS (SELECT * FROM ${changed_bronze_lines})
SELECT * FROM (WITH raw_order_lines AS (SELECT * FROM changed) SELECT * FROM ${dim_customers})
