WITH changes AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS arrived FROM ${cleaned_changes}
),
book_days AS (SELECT arrived AS book_day FROM changes UNION SELECT arrived - 1 FROM changes),
winners AS (
    SELECT DISTINCT ON (book_day, row_id) *
    FROM book_days
    JOIN changes ON arrived <= book_day
    ORDER BY changed_at DESC, update_id DESC
),
books AS (
    SELECT book_day, order_year_month, count(*) AS n, coalesce(sum(sales::DECIMAL(18, 2)), 0) AS sold
    FROM (
        SELECT book_day, order_year_month, sales
        FROM (SELECT * FROM book_days, ${silver_lines}) AS loaded
        ANTI JOIN winners USING (book_day, row_id)
        UNION ALL
        SELECT book_day, order_year_month, sales
        FROM winners
        WHERE change_type != 'delete' AND order_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT
    received_date,
    order_year_month,
    sum(if(side = 1, n, 0))::BIGINT AS line_count,
    sum(if(side = 1, sold, 0))::DOUBLE AS revenue,
    sum(side * n)::BIGINT AS line_delta,
    sum(side * sold)::DOUBLE AS revenue_delta
FROM (SELECT *, book_day AS received_date, 1 AS side FROM books UNION ALL SELECT *, book_day + 1, -1 FROM books)
WHERE received_date IN (SELECT arrived FROM changes)
GROUP BY ALL
HAVING line_delta != 0 OR revenue_delta != 0
