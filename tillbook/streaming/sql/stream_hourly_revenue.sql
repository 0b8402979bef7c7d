SELECT
    date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS window_start,
    region,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(sales::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
    coalesce(sum(profit::DECIMAL(18, 2)), 0)::DOUBLE AS profit,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3_600_000_000) AS late_lines
FROM ${cleaned_changes}
WHERE change_type = 'insert' AND order_id IS NOT NULL
GROUP BY ALL
