-- Daily weather from the faultless readings, each three-hour slot counting once.
-- uses: type_weather_readings
SELECT
    date, city, count(*) AS slots, avg(degrees) FILTER (slot BETWEEN 2 AND 6) AS avg_temp,
    max(gust) AS max_gust, 3 * count(*) FILTER (wet > 0 AND 2 * wet >= gauges) AS hours_rain,
    avg(moisture) AS humidity
FROM (
    SELECT
        date, city, hour(try_cast(time AS TIME)) // 3 AS slot, avg(temp_c) AS degrees,
        max(gust_kmh) AS gust, count(*) FILTER (rain_mm > 0) AS wet, count(rain_mm) AS gauges,
        avg(humidity_pct) AS moisture
    FROM type_weather_readings
    WHERE status = 'ok'
    GROUP BY ALL
)
GROUP BY date, city
