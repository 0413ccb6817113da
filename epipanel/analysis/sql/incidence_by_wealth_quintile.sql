-- Monthly cases per million in five groups of countries by GDP per head.
-- uses: country_facts, country_months
SELECT
    quintile, month, count(*) AS countries, sum(heads)::BIGINT AS population,
    sum(months.cases)::BIGINT AS cases, sum(months.cases) * 1e6 / sum(heads) AS incidence
FROM (
    SELECT
        country, population AS heads,
        row_number() OVER (ORDER BY gdp_per_cap, country) - 1 AS place,
        (1 + 5 * place // count(*) OVER ())::INTEGER AS quintile
    FROM country_facts
    WHERE gdp_per_cap IS NOT NULL
)
JOIN country_months AS months USING (country)
GROUP BY quintile, month
