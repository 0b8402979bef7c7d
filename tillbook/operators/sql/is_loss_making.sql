SELECT
    row_id, order_id,
    loaded.profit AS raw_profit,
    is_loss_making
FROM ${traced_silver_lines}
