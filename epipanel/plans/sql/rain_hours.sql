-- Hours of rain per city and day.
-- uses: daily_weather
SELECT date, city, hours_rain FROM daily_weather
