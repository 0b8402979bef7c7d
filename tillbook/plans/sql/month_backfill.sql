WITH restated AS (SELECT * FROM ${restated_silver_lines})
SELECT * FROM ${silver_lines} AS lines ANTI JOIN restated USING (order_year_month)
UNION ALL
SELECT * FROM restated
