-- The summed population of all countries.
-- uses: populations
SELECT sum(population)::BIGINT AS population FROM populations
