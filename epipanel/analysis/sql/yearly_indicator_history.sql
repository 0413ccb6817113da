-- GDP per head, its growth and the last known Gini and child mortality for every year.
WITH years AS (
    SELECT
        country, year, max(gdp / population) FILTER (population > 0) AS gdp_per_cap,
        max(gini) AS inequality, max(mortaliy_under5) AS mortality
    FROM economies
    WHERE country IS NOT NULL AND year IS NOT NULL
    GROUP BY country, year
)
SELECT
    years.country, years.year, years.gdp_per_cap,
    max(years.gdp_per_cap / past.gdp_per_cap) FILTER (
        past.year = years.year::BIGINT - 1 AND past.gdp_per_cap > 0 AND years.gdp_per_cap > 0
    ) AS growth_factor,
    arg_max(past.inequality, past.year) AS gini,
    max(past.year) FILTER (past.inequality IS NOT NULL) AS gini_year,
    arg_max(past.mortality, past.year) AS mortality_under5,
    max(past.year) FILTER (past.mortality IS NOT NULL) AS mortality_year
FROM years
JOIN years AS past ON past.country = years.country AND past.year <= years.year
GROUP BY years.country, years.year, years.gdp_per_cap
