-- Every row of source_lines under the frame rules. Columns other than a line's pass through.
WITH stripped AS (
    SELECT
        COLUMNS(lambda c: NOT regexp_matches(c, '[rt]_id|_name|mode|segment|city|state|category|region|country')),
        regexp_replace(
            COLUMNS('[rt]_id|_name|mode|segment|city|state|category|region|country'),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        ) AS "\0"
    FROM ${typed_lines}
),
rounded AS (
    SELECT
        * EXCLUDE (
            source_row, ship_mode, customer_name, product_name, segment, city, state, category, sub_category
        ) REPLACE (
            upper(region) AS region,
            upper(country) AS country,
            round_even(sales * 100, 0) / 100 + 0.0 AS sales,
            round_even(discount * 10000, 0) / 10000 + 0.0 AS discount,
            round_even(profit * 100, 0) / 100 + 0.0 AS profit
        ),
        array_to_string(list_transform(
            regexp_extract_all(
                COLUMNS('^(ship_mode|\w+_name|segment|city|state|category|sub_category)$'),
                '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.'
            ),
            lambda word: upper(word[1]) || lower(word[2:])
        ), '') AS "\1"
    FROM stripped
),
dated_lines AS (
    SELECT
        *,
        printf('%.2f', profit / nullif(sales, 0) * 100)::DOUBLE + 0.0 AS profit_margin_pct,
        round_even(sales * (1 - discount) * 100, 0) / 100 + 0.0 AS discounted_sales,
        coalesce(profit < 0, false) AS is_loss_making
    FROM rounded
)
SELECT * FROM ${lines_with_calendar}
