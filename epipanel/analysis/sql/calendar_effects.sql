-- Cases by country, season and weekend, with all subtotals.
-- uses: country_days
SELECT
    country, season, weekend, count(*) AS days, sum(figure)::BIGINT AS cases,
    avg(figure) AS mean_cases, count(*) FILTER (figure = 0) AS zero_days
FROM (
    SELECT
        country, cases AS figure,
        (quarter(date) - 1)::INTEGER AS season, (isodow(date) >= 6)::INTEGER AS weekend
    FROM country_days
)
GROUP BY CUBE (country, season, weekend)
HAVING count(*) > 0
