-- The yearly indicators with GDP in millions.
SELECT country, year, gdp / 1000000 AS gdp_millions, gini, mortaliy_under5 AS mortality_under5
FROM economies
