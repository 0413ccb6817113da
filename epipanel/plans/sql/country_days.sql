-- One case figure per country and date: the sum of the day's distinct counts.
SELECT country, date, sum(confirmed)::BIGINT AS cases
FROM (SELECT DISTINCT country, date, confirmed FROM covid19_basic_differences)
WHERE country IS NOT NULL AND date IS NOT NULL AND confirmed IS NOT NULL
GROUP BY country, date
