-- Correlation of each country's cases with each weather measure 0, 7, 14 and 21 days before.
-- uses: country_day_facts
SELECT
    later.country, measure, lag_days, count(*) AS pairs,
    if(min(cases) < max(cases) AND min(level) < max(level), corr(cases, level), NULL) AS correlation
FROM (
    SELECT *, unnest([0, 7, 14, 21]) AS lag_days
    FROM (
        SELECT
            country, date,
            unnest(['avg_temp', 'max_gust', 'hours_rain', 'humidity']) AS measure,
            unnest([avg_temp, max_gust, hours_rain, humidity]) AS level
        FROM country_day_facts
    )
    WHERE level IS NOT NULL
) AS earlier
JOIN country_day_facts AS later
    ON later.country = earlier.country AND later.date = earlier.date + lag_days
GROUP BY later.country, measure, lag_days
HAVING count(*) >= 30
