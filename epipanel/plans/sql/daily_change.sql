-- Daily cases and tests of the countries starting with "cze", with changes since the previous row.
-- uses: build_panel
SELECT
    country, date,
    confirmed, confirmed - lag(confirmed) OVER series AS conf_diff,
    tests_performed, tests_performed - lag(tests_performed) OVER series AS tests_diff
FROM (
    SELECT country, date, max(confirmed) AS confirmed, max(tests_performed) AS tests_performed
    FROM build_panel
    WHERE date IS NOT NULL AND starts_with(lower(country), 'cze')
    GROUP BY country, date
)
WINDOW series AS (PARTITION BY country ORDER BY date)
