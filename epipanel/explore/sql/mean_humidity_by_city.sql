-- Each city's mean humidity.
-- uses: weather_numerals
SELECT city, avg(humidity_digits::DOUBLE) AS humidity
FROM weather_numerals
WHERE city IS NOT NULL
GROUP BY city
