-- Running totals per country, with the days since the total first reached 100.
-- uses: country_days, populations
SELECT
    country, date, cases, cumulative, cumulative * 1e6 / population AS cumulative_per_mil,
    if(date >= outbreak, date - outbreak, NULL)::INTEGER AS outbreak_day
FROM (
    SELECT *, min(date) FILTER (cumulative >= 100) OVER (PARTITION BY country) AS outbreak
    FROM (
        SELECT *, (sum(cases) OVER (PARTITION BY country ORDER BY date))::BIGINT AS cumulative
        FROM country_days
    )
)
LEFT JOIN populations USING (country)
