-- Each city's weather by month, with its warmest day and longest wet spell.
-- uses: daily_weather
WITH dated AS (
    SELECT *, date_trunc('month', date)::DATE AS month FROM daily_weather WHERE date IS NOT NULL
), spells AS (
    SELECT city, month, count(*) AS length
    FROM (
        SELECT
            city, month,
            date - (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS run
        FROM dated
        WHERE hours_rain > 0
    )
    GROUP BY city, month, run
)
SELECT
    city, month, count(*)::INTEGER AS days, avg(avg_temp) AS mean_temp,
    first(date ORDER BY avg_temp DESC, date) FILTER (avg_temp IS NOT NULL) AS warmest_date,
    max(max_gust) AS max_gust, (count(*) FILTER (hours_rain > 0))::INTEGER AS wet_days,
    coalesce(max(longest), 0)::INTEGER AS longest_wet_spell
FROM dated
LEFT JOIN (SELECT city, month, max(length) AS longest FROM spells GROUP BY ALL) USING (city, month)
GROUP BY city, month
