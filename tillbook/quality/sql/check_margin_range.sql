SELECT * FROM ${silver_lines} WHERE profit_margin_pct NOT BETWEEN -100 AND 100
