SELECT *, count(row_id) OVER (PARTITION BY row_id) > 1 AS row_id_conflict
FROM (SELECT *, count(*) AS copies FROM raw_order_lines GROUP BY ALL)
