-- One row per country with total cases and the largest value of each indicator in the panel.
-- uses: country_totals, populations, build_panel
SELECT
    country, population, confirmed_total, confirmed_total * 1e6 / population AS incidence,
    indicators.* EXCLUDE (country)
FROM country_totals
JOIN populations USING (country)
JOIN (
    SELECT
        country,
        max(population_density) AS population_density,
        max(median_age_2018) AS median_age_2018,
        max(gdp_per_cap) AS gdp_per_cap,
        max(gini) AS gini,
        max(mortality_under5) AS mortality_under5,
        max(life_expectancy_2015) AS life_expectancy_2015,
        max(life_expectancy_difference) AS life_expectancy_difference
    FROM build_panel
    GROUP BY country
) AS indicators USING (country)
