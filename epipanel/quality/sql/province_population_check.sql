-- The summed provinces of each country against its national population.
-- uses: national_population
SELECT
    *, province_total - national_population AS difference,
    (sign(province_total) * sign(national_population)
        * ((2 * abs(province_total::HUGEINT) * 100 * 100 + abs(national_population))
            // nullif(2 * abs(national_population::HUGEINT), 0)))::DOUBLE / 100 AS covered_perc
FROM (
    SELECT
        country, count(*) AS provinces, count(*) - count(heads) AS unknown_provinces,
        sum(heads)::BIGINT AS province_total
    FROM (SELECT country, province, max(population) AS heads FROM lookup_table GROUP BY ALL)
    WHERE country IS NOT NULL AND province IS NOT NULL
    GROUP BY country
)
LEFT JOIN (
    SELECT country, max(population) AS national_population FROM national_population GROUP BY ALL
) USING (country)
