-- Every case row with the day's largest test figure.
-- uses: largest_daily_tests
SELECT country, date, confirmed, tests_performed
FROM covid19_basic_differences
LEFT JOIN largest_daily_tests USING (country, date)
