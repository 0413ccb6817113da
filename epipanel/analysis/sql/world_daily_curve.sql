-- The world's cases, rate and leading country by day.
-- uses: country_days, populations
SELECT
    date, count(*) AS countries, sum(days.cases)::BIGINT AS cases,
    (sum(sum(days.cases)) OVER (ORDER BY date))::BIGINT AS cumulative,
    sum(days.cases) FILTER (population IS NOT NULL) * 1e6 / sum(population) AS incidence,
    first(country ORDER BY days.cases DESC, country) AS top_country, max(days.cases) AS top_cases
FROM country_days AS days
LEFT JOIN populations USING (country)
GROUP BY date
