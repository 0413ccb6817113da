-- Cases per country and calendar month.
-- uses: country_days
SELECT date_trunc('month', date)::DATE AS month, country, sum(cases)::BIGINT AS cases
FROM country_days
GROUP BY ALL
