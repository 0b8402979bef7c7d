SELECT
    row_id, order_id,
    loaded.region AS raw_region,
    loaded.country AS raw_country,
    region, country
FROM ${traced_silver_lines}
