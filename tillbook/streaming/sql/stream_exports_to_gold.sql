WITH accepted AS (SELECT * FROM ${accepted_records}),
cleaned_lines AS (
    WITH raw_order_lines AS (SELECT * FROM accepted) SELECT * FROM ${silver_lines}
),
sound AS (
    SELECT file_id FROM ${checked_lines}
    GROUP BY file_id
    HAVING count(*) > 1000 AND bool_and(failed_checks = '')
),
passed AS (SELECT * EXCLUDE (file_id, record_no) FROM accepted SEMI JOIN sound USING (file_id))
SELECT * FROM (WITH raw_order_lines AS (SELECT * FROM passed) SELECT * FROM ${fact_profitability})
