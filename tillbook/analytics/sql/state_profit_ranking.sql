WITH cities AS (
    SELECT order_year, region, state, city, coalesce(sum(sales), 0) AS sold, coalesce(sum(profit), 0) AS earned
    FROM ${decimal_lines}
    WHERE state IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_year, region, state,
    sum(sold)::DOUBLE AS revenue,
    sum(earned)::DOUBLE AS profit,
    rank() OVER (PARTITION BY order_year, region ORDER BY sum(earned) DESC) AS profit_rank,
    revenue / nullif(sum(sum(sold)) OVER (PARTITION BY order_year, region), 0) AS revenue_share,
    first(city ORDER BY earned, city) FILTER (city IS NOT NULL) AS weakest_city
FROM cities
GROUP BY order_year, region, state
