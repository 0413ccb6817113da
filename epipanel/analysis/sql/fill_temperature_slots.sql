-- Temperatures on the straight line between known slots that are at most 24 hours apart.
-- uses: weather_numerals
WITH known AS (
    SELECT city, date + try_cast(time AS TIME) AS moment, avg(temp_digits::DOUBLE) AS degrees
    FROM weather_numerals
    WHERE city IS NOT NULL AND date IS NOT NULL AND temp_digits IS NOT NULL
        AND time IN ('00:00', '03:00', '06:00', '09:00', '12:00', '15:00', '18:00', '21:00')
    GROUP BY ALL
), spans AS (
    SELECT
        *, lead(degrees) OVER series - degrees AS rise,
        date_diff('hour', moment, lead(moment) OVER series) AS gap_hours
    FROM known
    WINDOW series AS (PARTITION BY city ORDER BY moment)
)
SELECT
    city, (moment + to_hours(hours))::DATE AS date,
    strftime(moment + to_hours(hours), '%H:%M') AS time,
    round((degrees + rise * (hours / 3) / (gap_hours / 3))::VARCHAR::DECIMAL(38, 18), 6)::DOUBLE
        AS temp_c,
    gap_hours::INTEGER AS gap_hours
FROM (SELECT *, unnest(range(3, gap_hours, 3)) AS hours FROM spans WHERE gap_hours <= 24)
