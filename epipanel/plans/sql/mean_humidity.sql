-- Mean humidity per city and day.
-- uses: daily_weather
SELECT date, city, humidity FROM daily_weather
