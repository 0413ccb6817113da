-- The case table as it is.
SELECT date, country, confirmed FROM covid19_basic_differences
