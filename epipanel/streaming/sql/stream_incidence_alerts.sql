-- The high dates of each country whose previous date isn't high.
-- uses: trailing_weeks
SELECT country, date AS alert_date, cases_7, cases_7 * 1e6 / population AS incidence_7
FROM trailing_weeks AS today
ANTI JOIN trailing_weeks AS yesterday
    ON yesterday.country = today.country AND yesterday.date = today.date - 1 AND yesterday.high
WHERE high
