-- The economic indicators of 2020.
SELECT * FROM economies WHERE year = 2020
