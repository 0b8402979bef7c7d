SELECT
    order_year, region, ship_mode,
    count(timed) AS timed_lines,
    count(*) - count(timed) AS invalid_lines,
    avg(timed) AS avg_days,
    list(timed ORDER BY timed NULLS LAST)[(count(timed) * 50 + 99) // 100] AS p50_days,
    list(timed ORDER BY timed NULLS LAST)[(count(timed) * 95 + 99) // 100] AS p95_days,
    max(timed) AS max_days,
    count(timed) FILTER (shipping_speed = 'Slow') / nullif(count(timed), 0) AS slow_share
FROM (SELECT *, if(days_to_ship >= 0, days_to_ship, NULL) AS timed FROM ${silver_lines})
GROUP BY ALL
