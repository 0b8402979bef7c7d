WITH spellings AS (
    SELECT
        country, state, city, postal_code,
        regexp_extract(postal_code, '^[\t-\r\x85\pZ]*(\d{3,5})(-\d+|\.0)?[\t-\r\x85\pZ]*$', 1) AS digits,
        count(*) AS line_count
    FROM ${silver_lines}
    GROUP BY ALL
)
SELECT
    * EXCLUDE (digits),
    coalesce(
        lpad(nullif(digits, ''), 5, '0'), upper(regexp_replace(postal_code, '[\t-\r\x85\pZ]', '', 'g'))
    ) AS standard_code,
    count(*) OVER (PARTITION BY country, state, city, standard_code) AS spellings
FROM spellings
QUALIFY count(*) OVER (PARTITION BY country, state, city, standard_code) > 1
