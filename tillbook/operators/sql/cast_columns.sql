WITH source_lines AS (SELECT * FROM branch_order_lines)
SELECT
    row_id, order_id, order_date, ship_date, sales, quantity, discount, profit,
    concat_ws(
        ',',
        if(row_id IS NULL AND source_row.row_id IS NOT NULL, 'row_id', NULL),
        if(order_date IS NULL AND source_row.order_date IS NOT NULL, 'order_date', NULL),
        if(ship_date IS NULL AND source_row.ship_date IS NOT NULL, 'ship_date', NULL),
        if(sales IS NULL AND source_row.sales IS NOT NULL, 'sales', NULL),
        if(quantity IS NULL AND source_row.quantity IS NOT NULL, 'quantity', NULL),
        if(discount IS NULL AND source_row.discount IS NOT NULL, 'discount', NULL),
        if(profit IS NULL AND source_row.profit IS NOT NULL, 'profit', NULL)
    ) AS bad_columns
FROM ${typed_lines}
