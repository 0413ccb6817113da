-- Each population density to 2 places.
SELECT country, round(population_density::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS population_density
FROM countries
