-- All countries ranked by cases as a rounded percentage of population.
-- uses: country_totals, national_population
SELECT
    row_number() OVER (
        ORDER BY affected_population_perc DESC NULLS LAST, country NULLS LAST, population NULLS LAST
    )::INTEGER AS affected_rank,
    *
FROM (
    SELECT
        country, confirmed_total AS confirmed, population,
        (sign(confirmed_total) * sign(population)
            * ((2 * abs(confirmed_total::HUGEINT) * 100 * 100 + abs(population))
                // nullif(2 * abs(population::HUGEINT), 0)))::DOUBLE / 100
            AS affected_population_perc
    FROM country_totals
    LEFT JOIN (SELECT DISTINCT country, population FROM national_population) USING (country)
)
