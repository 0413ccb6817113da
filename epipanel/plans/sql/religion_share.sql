-- Adherents in 2020 as a percentage of the national population, under the case table's names.
-- uses: country_crosswalk, national_population
SELECT
    country, religion,
    (sign(rel_pop) * sign(total_pop)
        * ((2 * abs(rel_pop::HUGEINT) * 100 * 100 + abs(total_pop))
            // nullif(2 * abs(total_pop::HUGEINT), 0)))::DOUBLE / 100 AS believer_percentage,
    rel_pop, total_pop
FROM (
    SELECT
        country1 AS country, religion,
        religions.population AS rel_pop, national.population AS total_pop
    FROM religions
    LEFT JOIN country_crosswalk ON country2 = religions.country
    LEFT JOIN national_population AS national ON national.country = country1
    WHERE year = 2020
)
