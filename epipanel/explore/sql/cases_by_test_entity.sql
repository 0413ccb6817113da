-- Every case row once per test row of its day.
SELECT country, date, confirmed, entity, tests_performed
FROM covid19_basic_differences
LEFT JOIN covid19_tests USING (country, date)
