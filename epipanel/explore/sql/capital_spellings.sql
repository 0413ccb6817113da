-- Each capital beside the name under which its weather is looked up.
-- uses: respelled_capitals
SELECT country, capital_city, coalesce(in_weather, capital_city) AS city
FROM countries
LEFT JOIN respelled_capitals ON in_countries = capital_city
