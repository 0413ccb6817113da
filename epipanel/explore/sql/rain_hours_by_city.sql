-- Each city's hours of rain.
-- uses: daily_weather
SELECT city, sum(hours_rain)::BIGINT AS hours_rain FROM daily_weather GROUP BY city
