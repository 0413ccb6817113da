-- The weather values without their units.
SELECT
    date, city, time,
    trim(replace(temp, ' °c', ''), ' ') AS temp, trim(replace(gust, 'km/h', ''), ' ') AS gust,
    trim(replace(rain, 'mm', ''), ' ') AS rain, trim(replace(humidity, '%', ''), ' ') AS humidity
FROM weather
