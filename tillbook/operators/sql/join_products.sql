SELECT row_id, order_id, product_id, product_avg_margin FROM ${line_margin_vs_product}
