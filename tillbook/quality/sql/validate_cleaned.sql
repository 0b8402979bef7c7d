WITH cleaned_lines AS (SELECT * FROM ${hand_kept_silver_lines})
SELECT * EXCLUDE (check_no) FROM ${cleaned_gate}
