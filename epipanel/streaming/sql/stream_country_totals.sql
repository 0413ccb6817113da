-- Distinct reports, total cases and latest date of each country.
SELECT
    country, count(*) AS reports, sum(confirmed)::BIGINT AS confirmed_total,
    max(date) AS latest_date
FROM (SELECT DISTINCT * FROM covid19_basic_differences)
GROUP BY country
