-- Cases as a percentage of tests per country, entity and week, over the days that have both.
-- uses: country_days
SELECT
    country, entity, date_trunc('week', date)::DATE AS week_start, count(*)::INTEGER AS days,
    sum(country_days.cases)::BIGINT AS cases, sum(figure)::BIGINT AS tests,
    sum(country_days.cases) * 1e2 / sum(figure) AS positivity_perc
FROM (
    SELECT country, date, entity, max(tests_performed) AS figure
    FROM covid19_tests
    WHERE tests_performed > 0
    GROUP BY ALL
)
JOIN country_days USING (country, date)
GROUP BY ALL
