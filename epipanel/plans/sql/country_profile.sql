-- Country attributes, with capitals spelled as in the weather table.
-- uses: respelled_capitals
SELECT
    country, coalesce(in_weather, capital_city) AS capital_city,
    life_expectancy, population_density, median_age_2018, iso3
FROM countries
LEFT JOIN respelled_capitals ON in_countries = capital_city
