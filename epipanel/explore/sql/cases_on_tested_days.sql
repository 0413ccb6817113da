-- Each country's cases on the days with a test figure.
-- uses: distinct_case_reports, largest_daily_tests
SELECT country, sum(confirmed)::BIGINT AS confirmed
FROM distinct_case_reports
SEMI JOIN largest_daily_tests USING (country, date)
GROUP BY country
