-- The 7-day mean and 14-day rate of every country-day.
-- uses: country_days, populations
SELECT
    today.country, today.date,
    (count(*) FILTER (today.date - past.date < 7))::INTEGER AS days_7,
    (sum(past.cases) FILTER (today.date - past.date < 7))::BIGINT AS cases_7,
    avg(past.cases) FILTER (today.date - past.date < 7) AS mean_7,
    sum(past.cases) * 1e6 / any_value(population) AS incidence_14
FROM country_days AS today
JOIN country_days AS past
    ON past.country = today.country AND today.date - past.date BETWEEN 0 AND 13
LEFT JOIN populations ON populations.country = today.country
GROUP BY today.country, today.date
