-- All cases as a percentage of the population of the reporting countries.
-- uses: country_totals, national_population
SELECT
    *,
    (sign(world_confirmed) * sign(world_population)
        * ((2 * abs(world_confirmed::HUGEINT) * 100 * 100 + abs(world_population))
            // nullif(2 * abs(world_population::HUGEINT), 0)))::DOUBLE / 100 AS affected_perc
FROM (
    SELECT
        (SELECT sum(confirmed_total) FROM country_totals)::BIGINT AS world_confirmed,
        (
            SELECT sum(population)
            FROM (SELECT DISTINCT country, population FROM national_population)
            JOIN country_totals USING (country)
        )::BIGINT AS world_population
)
