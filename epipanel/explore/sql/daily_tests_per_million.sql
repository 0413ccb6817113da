-- Each test figure per million people.
-- uses: populations
SELECT
    date, country, entity, tests_performed,
    (sign(tests_performed) * sign(population)
        * ((2 * abs(tests_performed::HUGEINT) * 1000000 * 100 + abs(population))
            // nullif(2 * abs(population::HUGEINT), 0)))::DOUBLE / 100 AS test_per_mil
FROM covid19_tests
LEFT JOIN populations USING (country)
