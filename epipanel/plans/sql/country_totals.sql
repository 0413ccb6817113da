-- Total cases per country. The panel's repetition is undone, so the case table alone decides.
SELECT country, sum(confirmed)::BIGINT AS confirmed_total
FROM (SELECT DISTINCT country, date, confirmed FROM covid19_basic_differences)
GROUP BY country
