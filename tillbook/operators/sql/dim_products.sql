SELECT
    product_id, product_name, category, sub_category,
    count(DISTINCT order_id) AS times_ordered,
    round(sum(sales) * 100 / count(sales)) / 100 + 0.0 AS avg_selling_price,
    round(sum(discount) * 10000 / (100 * count(discount))) / 100 + 0.0 AS avg_discount_given,
    round(sum(profit_margin_pct) * 100 / count(profit_margin_pct)) / 100 + 0.0 AS avg_profit_margin,
    sum(profit)::DOUBLE AS total_profit_generated,
    count(*) FILTER (is_loss_making) AS times_sold_at_loss
FROM ${decimal_lines}
GROUP BY ALL
