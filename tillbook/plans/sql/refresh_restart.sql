WITH steps AS (
    SELECT step, if(count(row_count) > 0, 'ok', min(status)) AS status, sum(row_count)::BIGINT AS row_count
    FROM ${full_refresh}
    GROUP BY step
)
SELECT
    *,
    CASE WHEN status = 'skipped' THEN 0 WHEN status = 'failed' OR step = 'gold' THEN 2 ELSE 1 END::BIGINT
        AS attempts
FROM steps
