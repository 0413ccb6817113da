-- Each reading's temperature and gust as numbers.
-- uses: weather_numerals
SELECT date, city, time, temp_digits::DOUBLE AS temp_c, gust_digits::DOUBLE AS gust_kmh
FROM weather_numerals
