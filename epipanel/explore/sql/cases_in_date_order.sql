-- The case rows by date and country.
SELECT * FROM covid19_basic_differences ORDER BY date NULLS FIRST, country NULLS FIRST
