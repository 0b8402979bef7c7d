SELECT
    category,
    sub_category,
    CASE
        WHEN discount IS NULL OR discount NOT BETWEEN 0 AND 1 THEN 'invalid'
        WHEN discount > 0.5 THEN 'high'
        WHEN discount > 0.2 THEN 'medium'
        WHEN discount > 0 THEN 'low'
        ELSE 'none'
    END AS band,
    count(*) AS line_count,
    count(*) FILTER (is_loss_making) AS loss_lines,
    coalesce(sum(sales), 0)::DOUBLE AS revenue,
    coalesce(sum(sales - discounted_sales), 0)::DOUBLE AS discount_amount,
    coalesce(sum(profit), 0)::DOUBLE AS profit,
    coalesce(sum(profit), 0)::DOUBLE / nullif(revenue, 0) * 100 AS margin_pct
FROM ${decimal_lines}
GROUP BY category, sub_category, band
