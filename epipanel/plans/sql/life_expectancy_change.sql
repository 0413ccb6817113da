-- Life expectancy in 1965 and 2015 with the gain, anchored on the 1965 rows.
SELECT
    early.country, early.iso3,
    early.life_expectancy AS life_expectancy_1965,
    late.life_expectancy AS life_expectancy_2015,
    round(
        late.life_expectancy::VARCHAR::DECIMAL(37, 18)
            - early.life_expectancy::VARCHAR::DECIMAL(37, 18),
        2
    )::DOUBLE AS life_expectancy_difference
FROM life_expectancy AS early
LEFT JOIN life_expectancy AS late ON late.country = early.country AND late.year = 2015
WHERE early.year = 1965
