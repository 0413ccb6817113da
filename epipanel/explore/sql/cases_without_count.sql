-- Case rows that carry no figure.
SELECT date, country FROM covid19_basic_differences WHERE confirmed IS NULL
