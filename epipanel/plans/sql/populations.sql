-- One population per country: its largest positive national one.
-- uses: national_population
SELECT country, max(population) AS population
FROM national_population
WHERE country IS NOT NULL AND population > 0
GROUP BY country
