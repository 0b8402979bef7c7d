-- Every row of source_lines under the sql rules. Columns other than a line's pass through.
WITH stripped AS (
    SELECT
        COLUMNS(lambda c: NOT regexp_matches(c, '_date|_name|mode|segment|city|state|category|region|country')),
        regexp_replace(
            COLUMNS('_date|_name|mode|segment|city|state|category|region|country'),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        ) AS "\0"
    FROM source_lines
),
cased AS (
    SELECT
        * EXCLUDE (ship_mode, customer_name, segment, city, state, category, sub_category),
        array_to_string(list_transform(
            regexp_extract_all(
                COLUMNS('^(ship_mode|customer_name|segment|city|state|category|sub_category)$'),
                '(?s)[^\t-\r\x85\pZ\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]+|.'
            ),
            lambda word: upper(word[1]) || lower(word[2:])
        ), '') AS "\1"
    FROM stripped
),
typed AS (
    SELECT * REPLACE (
        upper(region) AS region,
        upper(country) AS country,
        try_strptime(regexp_extract(order_date, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y')::DATE AS order_date,
        try_strptime(regexp_extract(ship_date, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y')::DATE AS ship_date,
        if(isfinite(sales), sales, NULL) AS sales,
        if(isfinite(discount), discount, NULL) AS discount,
        if(isfinite(profit), profit, NULL) AS profit
    )
    FROM cased
),
dated_lines AS (
    SELECT
        * REPLACE (
            round(sales * 100) / 100 + 0.0 AS sales,
            round(discount * 10000) / 10000 + 0.0 AS discount,
            round(profit * 100) / 100 + 0.0 AS profit
        ),
        round(profit / nullif(sales, 0) * 100 * 100) / 100 + 0.0 AS profit_margin_pct,
        round(sales * (1 - discount) * 100) / 100 + 0.0 AS discounted_sales,
        coalesce(profit < 0, false) AS is_loss_making
    FROM typed
)
SELECT * FROM ${lines_with_calendar}
