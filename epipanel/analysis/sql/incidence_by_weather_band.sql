-- Pooled and median daily incidence per five-degree band, on wet and dry days.
-- uses: country_day_facts
SELECT
    floor(avg_temp / 5)::BIGINT * 5 AS temp_from, hours_rain > 0 AS wet,
    count(*) AS country_days, count(DISTINCT country) AS countries,
    sum(facts.cases)::BIGINT AS cases,
    sum(facts.cases) * 1e6 / sum(population) AS pooled_incidence,
    median(incidence) AS median_incidence
FROM country_day_facts AS facts
WHERE incidence IS NOT NULL AND avg_temp IS NOT NULL
GROUP BY ALL
