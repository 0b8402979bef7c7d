WITH months AS (
    SELECT region, category, date_trunc('month', order_date) AS first_day, coalesce(sum(sales), 0) AS sales
    FROM ${decimal_lines}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.region,
    own.category,
    strftime(own.first_day, '%Y-%m') AS order_year_month,
    own.sales::DOUBLE AS revenue,
    sum(other.sales) FILTER (other.first_day + INTERVAL 1 MONTH = own.first_day)::DOUBLE AS prior_month_revenue,
    sum(other.sales) FILTER (other.first_day + INTERVAL 1 YEAR = own.first_day)::DOUBLE AS prior_year_revenue,
    (revenue - prior_month_revenue) / nullif(prior_month_revenue, 0) * 100 AS mom_pct,
    (revenue - prior_year_revenue) / nullif(prior_year_revenue, 0) * 100 AS yoy_pct,
    sum(other.sales) FILTER (year(other.first_day) = year(own.first_day))::DOUBLE AS ytd_revenue
FROM months AS own
JOIN months AS other
    ON own.region IS NOT DISTINCT FROM other.region
    AND own.category IS NOT DISTINCT FROM other.category
    AND other.first_day <= own.first_day
GROUP BY own.region, own.category, own.first_day, own.sales
