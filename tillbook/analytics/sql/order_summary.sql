SELECT
    order_id,
    min(customer_id) AS customer_id,
    min(order_date) AS order_date,
    max(ship_date) AS last_ship_date,
    count(*) AS line_count,
    count(DISTINCT product_id) AS product_count,
    count(*) FILTER (is_loss_making) AS loss_lines,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(sales), 0)::DOUBLE AS revenue,
    coalesce(sum(discounted_sales), 0)::DOUBLE AS discounted_revenue,
    coalesce(sum(profit), 0)::DOUBLE AS profit,
    coalesce(sum(profit), 0) < 0 AS is_loss_order
FROM ${decimal_lines}
GROUP BY order_id
