-- Each city's strongest gust.
-- uses: daily_weather
SELECT city, max(max_gust) AS max_gust FROM daily_weather GROUP BY city
