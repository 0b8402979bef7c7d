WITH source_lines AS (SELECT * FROM raw_order_lines),
layers AS (
    SELECT order_year_month, if(order_id IS NULL, 'dropped', 'kept') AS layer, 0::DOUBLE AS amount
    FROM ${lines_by_sql_rules}
    UNION ALL SELECT order_year_month, 'silver', sales FROM ${silver_lines}
    UNION ALL SELECT order_year_month, 'fact', sales FROM ${fact_sales}
    UNION ALL SELECT order_year_month, 'summary', total_revenue FROM ${fact_profitability}
)
SELECT
    order_year_month,
    count(*) FILTER (layer IN ('dropped', 'kept')) AS bronze_rows,
    count(*) FILTER (layer = 'dropped') AS dropped_rows,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    count(*) FILTER (layer = 'fact') AS fact_rows,
    coalesce(sum(amount::DECIMAL(18, 2)) FILTER (layer = 'silver'), 0)::DOUBLE AS silver_sales,
    coalesce(sum(amount::DECIMAL(18, 2)) FILTER (layer = 'fact'), 0)::DOUBLE AS fact_revenue,
    coalesce(sum(amount::DECIMAL(18, 2)) FILTER (layer = 'summary'), 0)::DOUBLE AS summary_revenue,
    fact_rows = silver_rows AND silver_sales = fact_revenue AND silver_sales = summary_revenue AS balanced
FROM layers
GROUP BY order_year_month
