-- Total cases and tests per million, once for each population of a country.
-- uses: build_panel
SELECT
    country,
    (sign(cases) * sign(population)
        * ((2 * abs(cases::HUGEINT) * 1000000 * 100 + abs(population))
            // nullif(2 * abs(population::HUGEINT), 0)))::DOUBLE / 100 AS conf_per_mil,
    (sign(tests) * sign(population)
        * ((2 * abs(tests::HUGEINT) * 1000000 * 100 + abs(population))
            // nullif(2 * abs(population::HUGEINT), 0)))::DOUBLE / 100 AS tests_per_mil
FROM (SELECT DISTINCT country, population FROM build_panel)
LEFT JOIN (
    SELECT country, sum(confirmed) AS cases, sum(tests_performed) AS tests
    FROM (SELECT DISTINCT country, date, confirmed, tests_performed FROM build_panel)
    GROUP BY country
) USING (country)
