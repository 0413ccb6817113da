-- Every reading with the digits of its four values, null where the text holds no number.
SELECT
    date, city, time, temp, gust, rain, humidity,
    if(regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?'), t, NULL) AS temp_digits,
    if(regexp_full_match(g, '[+-]?[0-9]+(\.[0-9]+)?'), g, NULL) AS gust_digits,
    if(regexp_full_match(r, '[+-]?[0-9]+(\.[0-9]+)?'), r, NULL) AS rain_digits,
    if(regexp_full_match(h, '[+-]?[0-9]+'), h, NULL) AS humidity_digits
FROM (
    SELECT
        *,
        trim(replace(temp, ' °c', ''), ' ') AS t,
        trim(replace(gust, 'km/h', ''), ' ') AS g,
        trim(replace(rain, 'mm', ''), ' ') AS r,
        trim(replace(humidity, '%', ''), ' ') AS h
    FROM weather
)
