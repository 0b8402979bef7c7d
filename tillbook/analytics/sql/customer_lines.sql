-- The lines that have a customer and an order date, with the first day of their month.
SELECT *, date_trunc('month', order_date)::DATE AS first_day
FROM ${decimal_lines}
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
