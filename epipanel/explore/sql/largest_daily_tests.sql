-- The largest test figure of each country and date that has one.
SELECT country, date, max(tests_performed) AS tests_performed
FROM covid19_tests AS t
WHERE country IS NOT NULL AND date IS NOT NULL AND t.tests_performed IS NOT NULL
GROUP BY country, date
