WITH bronze AS MATERIALIZED (SELECT * FROM ${bronze_load})
SELECT * FROM (
    WITH raw_order_lines AS (SELECT * FROM bronze),
    cleaned_lines AS (SELECT * FROM ${decimal_lines}),
    run AS (
        SELECT
            CASE WHEN NOT EXISTS (FROM bronze) THEN 0 WHEN bool_and(passed) THEN 4 ELSE 1 END AS steps_done
        FROM ${cleaned_gate}
    ),
    items (step_no, step, item, row_count, total_profit) AS (
        SELECT 1, 'bronze', 'stg_orders', count(*), NULL FROM bronze
        UNION ALL
        SELECT 2, 'silver', 'orders_cleaned', count(*), sum(profit)::DOUBLE FROM cleaned_lines
        UNION ALL
        SELECT 3, 'gold', table_name, row_count, total_profit FROM ${gold_build}
        UNION ALL
        SELECT 4, 'test', concat_ws('.', table_name, column_name, check_name), failures, NULL
        FROM ${quality_report}
    ),
    placed AS (SELECT *, step_no - (SELECT steps_done FROM run) AS beyond FROM items)
    SELECT
        step,
        item,
        CASE
            WHEN beyond > 1 THEN 'skipped'
            WHEN beyond = 1 OR step = 'test' AND row_count > 0 THEN 'failed'
            ELSE 'ok'
        END AS status,
        if(beyond > 0, NULL, row_count) AS row_count,
        if(beyond > 0, NULL, total_profit) AS total_profit
    FROM placed
)
