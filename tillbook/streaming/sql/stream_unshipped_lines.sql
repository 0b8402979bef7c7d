WITH changes AS (
    SELECT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at) FROM order_line_updates
),
waits AS (
    SELECT DISTINCT
        update_id, row_id, order_id, changed_at AS placed_at, changed_at + INTERVAL 120 HOUR AS deadline
    FROM changes
    WHERE change_type = 'insert' AND ship_date IS NULL
)
SELECT * FROM waits
WHERE deadline < (SELECT max(changed_at) FROM changes)
    AND NOT EXISTS (
        SELECT * FROM changes
        WHERE changes.row_id = waits.row_id
            AND (change_type = 'delete' OR ship_date IS NOT NULL)
            AND changed_at BETWEEN placed_at AND deadline
    )
