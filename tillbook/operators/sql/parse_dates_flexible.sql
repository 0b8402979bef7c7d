SELECT
    row_id, order_id,
    loaded.order_date AS raw_order_date,
    loaded.ship_date AS raw_ship_date,
    order_date, ship_date
FROM ${traced_hand_kept_lines}
