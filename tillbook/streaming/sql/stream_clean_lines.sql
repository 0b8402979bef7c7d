WITH cleaned_lines AS (SELECT * FROM ${cleaned_changes} WHERE change_type != 'delete')
SELECT
    update_id, if(failed_checks = '', 'silver', 'quarantine') AS destination, failed_checks,
    row_id, order_id, order_date, customer_name, region, sales,
    profit_margin_pct, discounted_sales, is_loss_making, shipping_speed
FROM ${checked_lines}
