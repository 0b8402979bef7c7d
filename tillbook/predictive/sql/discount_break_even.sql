WITH fitted AS (
    SELECT
        sub_category,
        count(*) AS line_count,
        if(count(DISTINCT discount) > 1, regr_intercept(profit_margin_pct, discount), NULL) AS intercept,
        if(count(DISTINCT discount) > 1, regr_slope(profit_margin_pct, discount), NULL) AS slope,
        if(
            count(DISTINCT discount) > 1 AND count(DISTINCT profit_margin_pct) > 1,
            regr_r2(profit_margin_pct, discount),
            NULL
        ) AS r_squared
    FROM ${silver_lines}
    WHERE discount BETWEEN 0 AND 1 AND profit_margin_pct BETWEEN -100 AND 100
    GROUP BY sub_category
)
SELECT *, if(slope < 0, -intercept / slope, NULL) AS break_even_discount FROM fitted
