-- The kinds of test figure that each country reports.
SELECT country, entity FROM covid19_tests GROUP BY country, entity
