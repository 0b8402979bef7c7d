WITH deliveries AS (
    SELECT
        update_id,
        make_timestamp(epoch_us(received_at))::DATE AS received_date,
        (epoch_us(received_at) - epoch_us(changed_at)) / 3_600_000_000 AS hours
    FROM order_line_updates
)
SELECT
    received_date,
    count(DISTINCT update_id) AS changes,
    count(*) - count(DISTINCT update_id) AS redeliveries,
    count(DISTINCT update_id) FILTER (hours > 1) AS over_an_hour_late,
    count(DISTINCT update_id) FILTER (hours > 24) AS over_a_day_late,
    max(hours) AS max_delay_hours
FROM deliveries
GROUP BY received_date
