-- The strongest gust per city and day.
-- uses: daily_weather
SELECT date, city, max_gust FROM daily_weather
