-- Adherents in 2010 and 2020 side by side.
SELECT
    early.country, early.religion,
    early.population AS population_2010, late.population AS population_2020
FROM religions AS early
LEFT JOIN religions AS late
    ON late.country = early.country AND late.religion = early.religion AND late.year = 2020
WHERE early.year = 2010
