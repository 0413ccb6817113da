-- Mean temperature of each city and day that has daytime readings.
-- uses: daily_weather
SELECT date, city, avg_temp
FROM daily_weather AS days
WHERE EXISTS (
    SELECT 1 FROM weather
    WHERE weather.city = days.city AND weather.date IS NOT DISTINCT FROM days.date
        AND time BETWEEN '06:00' AND '18:00'
)
