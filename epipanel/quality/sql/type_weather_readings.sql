-- Every reading as numbers, with the first fault that it has.
-- uses: weather_numerals
SELECT
    date, city, time,
    temp_digits::DOUBLE AS temp_c, gust_digits::DOUBLE AS gust_kmh,
    rain_digits::DOUBLE AS rain_mm, humidity_digits::DOUBLE AS humidity_pct,
    CASE
        WHEN date IS NULL OR city IS NULL OR time IS NULL
            OR NOT regexp_full_match(time, '[0-2][0-9]:[0-5][0-9]') OR time > '23:59' THEN 'bad_key'
        WHEN list_count([temp, gust, rain, humidity])
            > list_count([temp_c, gust_kmh, rain_mm, humidity_pct]) THEN 'bad_text'
        WHEN temp_c < -90 OR temp_c > 60 OR gust_kmh < 0 OR gust_kmh > 500
            OR rain_mm < 0 OR humidity_pct < 0 OR humidity_pct > 100 THEN 'out_of_range'
        ELSE 'ok'
    END AS status
FROM weather_numerals
