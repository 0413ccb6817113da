-- Week-on-week growth and doubling time.
-- uses: country_days
WITH weeks AS (
    SELECT
        country, date_trunc('week', date)::DATE AS week_start,
        count(*)::INTEGER AS days, sum(cases)::BIGINT AS cases
    FROM country_days
    GROUP BY ALL
)
SELECT
    weeks.*, earlier.cases AS previous_cases,
    if(weeks.cases > 0 AND earlier.cases > 0, weeks.cases / earlier.cases, NULL) AS growth,
    7 * ln(2) / nullif(ln(growth), 0) AS doubling_days
FROM weeks
LEFT JOIN weeks AS earlier
    ON earlier.country = weeks.country AND earlier.week_start = weeks.week_start - 7
