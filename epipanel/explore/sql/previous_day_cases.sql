-- Each country-day with the cases of the previous reported day.
-- uses: country_days
SELECT *, lag(cases) OVER (PARTITION BY country ORDER BY date) AS previous_cases FROM country_days
