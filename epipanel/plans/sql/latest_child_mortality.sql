-- The last known child mortality of each country that has one.
SELECT country, mortaliy_under5 AS mortality_under5, year AS last_mortality_u5
FROM economies
WHERE mortaliy_under5 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country ORDER BY year DESC NULLS LAST, mortaliy_under5 DESC
) = 1
