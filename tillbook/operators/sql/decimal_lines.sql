-- The silver lines with their amounts as decimals, so that sums of them are exact.
SELECT * REPLACE (
    sales::DECIMAL(18, 2) AS sales,
    discount::DECIMAL(18, 4) AS discount,
    profit::DECIMAL(18, 2) AS profit,
    discounted_sales::DECIMAL(18, 2) AS discounted_sales,
    profit_margin_pct::DECIMAL(18, 2) AS profit_margin_pct
)
FROM ${silver_lines}
