-- Case rows of the countries starting with "cze".
SELECT * FROM covid19_basic_differences WHERE starts_with(lower(country), 'cze')
