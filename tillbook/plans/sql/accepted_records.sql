-- The records of the files that pass the raw gate, each with its file_id.
WITH records AS (
    SELECT line_no AS record_no, file_id, names, fields
    FROM ${export_records}
    WHERE list_contains(names, 'order_id')
    QUALIFY count(*) OVER (PARTITION BY file_id) > 1000
),
cells AS (
    SELECT record_no, file_id, column_name, fields[list_position(names, column_name)] AS cell
    FROM records, (DESCRIBE SELECT * FROM raw_order_lines)
),
source_lines AS (
    PIVOT cells
    ON column_name IN (
        row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
        country, city, state, postal_code, region, product_id, category, sub_category, product_name,
        sales, quantity, discount, profit
    )
    USING first(cell)
)
SELECT * EXCLUDE (source_row)
    REPLACE (source_row.order_date AS order_date, source_row.ship_date AS ship_date)
FROM ${typed_lines}
