-- Every case row with its country's population.
-- uses: populations
SELECT country, date, confirmed, population
FROM covid19_basic_differences
LEFT JOIN populations USING (country)
