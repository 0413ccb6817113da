-- GDP per head in 2020, rounded in whole numbers from billionths of a unit.
SELECT
    country,
    (sign(billionths) * sign(heads)
        * ((2 * abs(billionths) * 100 + abs(heads)) // nullif(2 * abs(heads), 0)))::DOUBLE / 100
        AS gdp_per_cap
FROM (
    SELECT
        country,
        replace(gdp::VARCHAR::DECIMAL(38, 9)::VARCHAR, '.', '')::HUGEINT AS billionths,
        population::HUGEINT * 1000000000 AS heads
    FROM economies
    WHERE year = 2020
)
