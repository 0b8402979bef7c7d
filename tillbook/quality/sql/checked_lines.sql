-- The rows of cleaned_lines with the row checks of the cleaned gate, and the names of those failed.
WITH judged AS (
    SELECT *, [
        {'check_name': 'no_null_order_ids', 'fails': order_id IS NULL},
        {'check_name': 'no_negative_sales', 'fails': coalesce(sales < 0, true)},
        {'check_name': 'no_negative_quantity', 'fails': coalesce(quantity <= 0, true)},
        {'check_name': 'valid_dates', 'fails': coalesce(ship_date < order_date, true)},
        {'check_name': 'valid_discount_range', 'fails': coalesce(discount < 0 OR discount > 1, true)},
        {'check_name': 'days_to_ship_positive', 'fails': coalesce(days_to_ship < 0, true)}
    ] AS checks
    FROM cleaned_lines
)
SELECT *, array_to_string([c.check_name FOR c IN checks IF c.fails], ',') AS failed_checks
FROM judged
