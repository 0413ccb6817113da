-- Negative counts, and counts of at least 100 above five times the median of the fortnight before.
-- uses: country_days
SELECT *, if(cases < 0, 'correction', 'spike') AS kind
FROM (
    SELECT *, if(count(*) OVER recent >= 7, median(cases::DOUBLE) OVER recent, NULL) AS baseline
    FROM country_days
    WINDOW recent AS (
        PARTITION BY country ORDER BY date
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
WHERE cases < 0 OR (cases >= 100 AND cases > 5 * baseline)
