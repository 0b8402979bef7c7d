WITH newer AS (SELECT * FROM ${restated_silver_lines} WHERE row_id IS NOT NULL),
older AS (
    SELECT * FROM ${silver_lines}
    WHERE row_id IS NOT NULL AND order_year_month IN (SELECT order_year_month FROM newer)
),
differing AS ((FROM older EXCEPT ALL FROM newer) UNION ALL (FROM newer EXCEPT ALL FROM older))
SELECT
    row_id,
    CASE WHEN min(side) = 1 THEN 'added' WHEN max(side) = -1 THEN 'removed' ELSE 'changed' END AS change_kind,
    count(*) FILTER (side = -1) AS old_rows,
    count(*) FILTER (side = 1) AS new_rows,
    coalesce(sum((side * sales)::DECIMAL(18, 2)), 0)::DOUBLE AS sales_delta,
    coalesce(sum((side * profit)::DECIMAL(18, 2)), 0)::DOUBLE AS profit_delta
FROM (SELECT *, -1 AS side FROM older UNION ALL SELECT *, 1 FROM newer)
WHERE row_id IN (SELECT row_id FROM differing)
GROUP BY row_id
