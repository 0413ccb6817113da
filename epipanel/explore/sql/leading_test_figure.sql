-- The largest test figure per country and date, with its entity.
SELECT country, date, tests_performed, entity
FROM covid19_tests
WHERE tests_performed IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country, date ORDER BY tests_performed DESC, entity DESC NULLS LAST
) = 1
