-- Each reading's humidity as a whole number.
-- uses: weather_numerals
SELECT date, city, time, try_cast(humidity_digits AS INTEGER) AS humidity_pct FROM weather_numerals
