-- Cities with more than 1% of the readings.
SELECT city, count(*) AS readings, (sum(count(*)) OVER ())::BIGINT AS total_readings
FROM weather
WHERE city IS NOT NULL
GROUP BY city
QUALIFY 100 * readings > total_readings
