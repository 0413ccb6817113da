-- Every case row with its weekend flag and season.
SELECT
    date, country, confirmed,
    coalesce(isodow(date) >= 6, false)::INTEGER AS weekend,
    ((month(date) - 1) // 3)::INTEGER AS season
FROM covid19_basic_differences
