-- Runs of missing days between two reports of a feed and place.
SELECT
    feed, place, previous + 1 AS gap_start, date - 1 AS gap_end,
    (date - previous - 1)::INTEGER AS missing_days
FROM (
    SELECT *, lag(date) OVER (PARTITION BY feed, place ORDER BY date) AS previous
    FROM (
        SELECT 'cases' AS feed, country AS place, date
        FROM covid19_basic_differences
        WHERE confirmed IS NOT NULL
        UNION SELECT 'tests', country, date FROM covid19_tests WHERE tests_performed IS NOT NULL
        UNION SELECT 'weather', city, date FROM weather
    )
    WHERE place IS NOT NULL AND date IS NOT NULL
)
WHERE date - previous > 1
