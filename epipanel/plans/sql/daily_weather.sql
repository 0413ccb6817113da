-- Daytime temperature, peak gust, rain hours and humidity per city and day.
-- uses: weather_numerals
SELECT
    date, city,
    (sign(billionths) * sign(divisor)
        * ((2 * abs(billionths::HUGEINT) * 1 * 100 + abs(divisor))
            // nullif(2 * abs(divisor::HUGEINT), 0)))::DOUBLE / 100 AS avg_temp,
    max_gust, hours_rain, humidity
FROM (
    SELECT
        date, city,
        sum(replace(temp_digits::DECIMAL(38, 9)::VARCHAR, '.', '')::HUGEINT)
            FILTER (time BETWEEN '06:00' AND '18:00') AS billionths,
        count(temp_digits) FILTER (time BETWEEN '06:00' AND '18:00') * 1000000000 AS divisor,
        max(gust_digits::DOUBLE) AS max_gust,
        3 * count(*) FILTER (rain IS DISTINCT FROM '0.0 mm') AS hours_rain,
        avg(humidity_digits::DOUBLE) AS humidity
    FROM weather_numerals
    WHERE city IS NOT NULL
    GROUP BY date, city
)
