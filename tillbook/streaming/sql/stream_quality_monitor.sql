WITH cleaned_lines AS (SELECT * FROM ${cleaned_changes} WHERE change_type != 'delete'),
outcomes AS (
    SELECT make_timestamp(epoch_us(received_at)) AS arrived, unnest(checks, recursive := true)
    FROM ${checked_lines}
)
SELECT
    time_bucket(INTERVAL 6 HOUR, arrived) - to_hours(6 * steps_back) AS window_start,
    check_name,
    count(*) AS line_count,
    count(*) FILTER (fails) AS failing_lines,
    count(*) FILTER (fails) / count(*) AS failing_share
FROM outcomes, range(4) AS steps (steps_back)
GROUP BY ALL
