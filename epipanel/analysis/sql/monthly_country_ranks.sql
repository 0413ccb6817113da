-- Countries ranked by monthly cases per million, with places gained since the month before.
-- uses: country_months, populations
WITH rates AS (
    SELECT
        month, country, cases,
        (sign(cases) * sign(population)
            * ((2 * abs(cases::HUGEINT) * 1000000 * 100 + abs(population))
                // nullif(2 * abs(population::HUGEINT), 0)))::DOUBLE / 100 AS conf_per_mil
    FROM country_months
    JOIN populations USING (country)
), ranks AS (
    SELECT *, (rank() OVER (PARTITION BY month ORDER BY conf_per_mil DESC))::INTEGER AS month_rank
    FROM rates
)
SELECT ranks.*, earlier.month_rank - ranks.month_rank AS places_up
FROM ranks
LEFT JOIN ranks AS earlier
    ON earlier.country = ranks.country AND earlier.month = ranks.month - INTERVAL 1 MONTH
