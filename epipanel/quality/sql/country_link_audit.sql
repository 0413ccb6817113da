-- Which other tables each reporting country reaches.
-- uses: national_population, country_profile
WITH profiled AS (
    SELECT national.country AS name, country_profile.*
    FROM national_population AS national
    JOIN country_profile USING (iso3)
)
SELECT
    reported AS country,
    EXISTS (FROM national_population AS n WHERE n.country = reported) AS has_national_row,
    EXISTS (FROM profiled WHERE name = reported) AS has_profile,
    EXISTS (FROM profiled JOIN economies USING (country) WHERE name = reported AND year = 2020)
        AS has_economy,
    EXISTS (FROM profiled JOIN religions USING (country) WHERE name = reported AND year = 2020)
        AS has_religions,
    EXISTS (
        FROM national_population AS n JOIN life_expectancy USING (iso3)
        WHERE n.country = reported AND year = 1965
    ) AS has_life_expectancy,
    EXISTS (FROM profiled SEMI JOIN weather ON city = capital_city WHERE name = reported)
        AS has_weather,
    (
        SELECT count(*) FROM covid19_tests AS t ANTI JOIN national_population USING (country)
        WHERE t.country = reported
    ) AS lost_test_rows
FROM (SELECT DISTINCT country AS reported FROM covid19_basic_differences WHERE country IS NOT NULL)
