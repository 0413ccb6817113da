-- The world's total cases and tests.
-- uses: country_days, largest_daily_tests
SELECT
    (SELECT sum(cases) FROM country_days)::BIGINT AS cases,
    (SELECT sum(tests_performed) FROM largest_daily_tests)::BIGINT AS tests
