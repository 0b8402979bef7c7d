WITH usual AS (
    SELECT product_id, round(sum(profit_margin_pct) * 100 / count(profit_margin_pct)) / 100 + 0.0 AS usual_margin
    FROM ${decimal_lines}
    GROUP BY product_id
)
SELECT
    update_id, row_id, product_id, profit_margin_pct, usual_margin,
    CASE
        WHEN profit_margin_pct NOT BETWEEN -100 AND 100 THEN 'out_of_range'
        WHEN usual_margin::DECIMAL(17, 2) - profit_margin_pct::DECIMAL(17, 2) >= 30 THEN 'below_usual'
    END AS reason
FROM ${cleaned_changes} AS changes
LEFT JOIN usual USING (product_id)
WHERE change_type != 'delete' AND order_id IS NOT NULL AND reason IS NOT NULL
