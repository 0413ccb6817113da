-- Days with more cases than the country's average day.
-- uses: country_days
SELECT *, avg(cases) OVER (PARTITION BY country) AS mean_cases
FROM country_days
QUALIFY cases > mean_cases
