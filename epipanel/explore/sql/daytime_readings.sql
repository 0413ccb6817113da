-- Readings with a city from six in the morning to six in the evening.
-- uses: readings_with_city
SELECT * FROM readings_with_city WHERE time >= '06:00' AND time <= '18:00'
