-- For every date with a report in the 7 days ending on it, their cases and whether these are high.
-- uses: country_days, populations
SELECT
    country, date + later::INTEGER AS date, population, sum(cases)::BIGINT AS cases_7,
    sum(cases) * 1000000 >= population::HUGEINT * 500 AS high
FROM (SELECT *, unnest(range(7)) AS later FROM country_days)
JOIN populations USING (country)
GROUP BY 1, 2, 3
