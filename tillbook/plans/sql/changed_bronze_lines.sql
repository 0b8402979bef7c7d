-- Bronze as it would have been exported after all changes.
SELECT * FROM raw_order_lines ANTI JOIN order_line_updates USING (row_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, change_type, changed_at, received_at)
FROM ${winning_changes}
WHERE change_type != 'delete'
