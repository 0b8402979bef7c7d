-- The change that counts for each row id of the feed.
SELECT DISTINCT ON (row_id) * FROM order_line_updates ORDER BY changed_at DESC, update_id DESC
