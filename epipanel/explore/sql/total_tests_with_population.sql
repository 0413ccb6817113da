-- Each country's total tests beside its population.
-- uses: largest_daily_tests, populations
SELECT country, sum(tests_performed)::BIGINT AS tests, any_value(population) AS population
FROM largest_daily_tests
LEFT JOIN populations USING (country)
GROUP BY country
