-- Distinct case reports with each distinct test report of their day, or alone if there is none.
SELECT
    date, country, confirmed, entity, tests_performed,
    if(tests_performed > 0, confirmed * 1e2 / tests_performed, NULL) AS positivity_perc
FROM (SELECT DISTINCT * FROM covid19_basic_differences WHERE COLUMNS(*) IS NOT NULL)
LEFT JOIN (SELECT DISTINCT * FROM covid19_tests WHERE tests_performed IS NOT NULL)
    USING (date, country)
