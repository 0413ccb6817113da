-- Countries ranked by the number of days that they reported.
-- uses: country_days
SELECT country, count(*) AS days, rank() OVER (ORDER BY count(*) DESC) AS place
FROM country_days
GROUP BY country
