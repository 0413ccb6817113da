-- The case rows without exact repeats.
SELECT DISTINCT * FROM covid19_basic_differences
