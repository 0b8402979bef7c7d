SELECT product_id, product_name, category, sub_category, times_sold_at_loss FROM ${dim_products}
