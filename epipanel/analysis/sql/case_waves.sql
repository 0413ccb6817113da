-- Runs of at least 14 high days, up to the country's last report.
-- uses: country_days, trailing_weeks
WITH high_days AS (
    SELECT
        country, date, cases, cases_7,
        date - (row_number() OVER (PARTITION BY country ORDER BY date))::INTEGER AS run
    FROM trailing_weeks
    LEFT JOIN country_days USING (country, date)
    JOIN (SELECT country, max(date) AS last_date FROM country_days GROUP BY ALL) USING (country)
    WHERE high AND date <= last_date
)
SELECT
    country, (row_number() OVER (PARTITION BY country ORDER BY run))::INTEGER AS wave,
    min(date) AS start_date, max(date) AS end_date, sum(cases)::BIGINT AS cases,
    first(date ORDER BY cases_7 DESC, date) AS peak_date, max(cases_7) AS peak_cases_7
FROM high_days
GROUP BY country, run
HAVING count(*) >= 14
