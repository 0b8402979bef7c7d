SELECT
    row_id,
    update_id,
    make_timestamp(epoch_us(changed_at)) AS changed_at,
    lines.row_id IS NOT NULL AS is_live,
    lines.order_id, lines.order_date, lines.ship_date, lines.quantity, lines.sales, lines.profit
FROM ${winning_changes} AS winners
LEFT JOIN ${silver_upsert} AS lines USING (row_id)
