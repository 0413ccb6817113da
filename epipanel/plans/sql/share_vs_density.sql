-- Each country's infected share in whole percent beside its density. Cases count once per row.
-- uses: build_panel, country_totals
SELECT
    country, confirmed, population,
    (sign(confirmed) * sign(population)
        * ((2 * abs(confirmed::HUGEINT) * 100 * 1 + abs(population))
            // nullif(2 * abs(population::HUGEINT), 0)))::DOUBLE / 1 AS affected_population_perc,
    population_density
FROM (
    SELECT sets.*, confirmed_total * count(*) OVER (PARTITION BY sets.country) AS confirmed
    FROM (SELECT DISTINCT country, population, population_density FROM build_panel) AS sets
    JOIN country_totals AS totals ON totals.country IS NOT DISTINCT FROM sets.country
)
