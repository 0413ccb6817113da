-- How the revisions in force change each revised country's days and total.
-- uses: country_days, winning_revisions, merge_case_revisions
SELECT
    country, count(*) AS revised_days,
    count(confirmed) FILTER (cases IS NULL) AS added_days,
    count(cases) FILTER (confirmed IS NULL) AS removed_days,
    count(*) FILTER (cases <> confirmed) AS changed_days,
    any_value(earlier)::BIGINT AS total_before, any_value(later)::BIGINT AS total_after,
    avg(revised_at::DATE - date) AS mean_delay_days
FROM winning_revisions
LEFT JOIN country_days USING (country, date)
LEFT JOIN (SELECT country, sum(cases) AS earlier FROM country_days GROUP BY ALL) USING (country)
LEFT JOIN (
    SELECT country, sum(confirmed) AS later
    FROM (SELECT DISTINCT * FROM merge_case_revisions WHERE date IS NOT NULL)
    GROUP BY ALL
) USING (country)
GROUP BY country
