-- Each country's life expectancy less its median age.
SELECT country, life_expectancy - median_age_2018 AS years FROM countries
