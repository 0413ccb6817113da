-- Every country-day with the latest test figure known by then.
-- uses: country_days
SELECT days.*, test_date, tests_performed, (date - test_date)::INTEGER AS age_days
FROM country_days AS days
ASOF LEFT JOIN (
    SELECT country, date AS test_date, max(tests_performed) AS tests_performed
    FROM covid19_tests
    WHERE date IS NOT NULL AND tests_performed IS NOT NULL
    GROUP BY ALL
) AS tested ON tested.country = days.country AND days.date >= tested.test_date
