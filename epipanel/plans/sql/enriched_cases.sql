-- Panel rows of "cases_to_enrich", which the statement that uses this one defines.
-- uses: country_crosswalk, national_population, country_profile, life_expectancy_change
-- uses: gdp_per_capita, latest_indicators, religion_share, daily_weather
SELECT
    facts.date, facts.country, confirmed,
    (sign(confirmed) * sign(population)
        * ((2 * abs(confirmed::HUGEINT) * 1000000 * 100 + abs(population))
            // nullif(2 * abs(population::HUGEINT), 0)))::DOUBLE / 100 AS conf_per_mil,
    entity, tests_performed,
    (sign(tests_performed) * sign(population)
        * ((2 * abs(tests_performed::HUGEINT) * 1000000 * 100 + abs(population))
            // nullif(2 * abs(population::HUGEINT), 0)))::DOUBLE / 100 AS test_per_mil,
    population, population_density, median_age_2018, gdp_per_cap,
    latest.* EXCLUDE (country),
    life.* EXCLUDE (country, iso3),
    religion, believer_percentage,
    sky.* EXCLUDE (date, city)
FROM cases_to_enrich AS facts
LEFT JOIN country_crosswalk AS names ON country1 = facts.country
LEFT JOIN covid19_tests AS tested ON tested.country = country1 AND tested.date = facts.date
LEFT JOIN national_population AS national ON national.country = country1
LEFT JOIN country_profile AS profile ON profile.iso3 = names.iso3
LEFT JOIN life_expectancy_change AS life ON life.iso3 = names.iso3
LEFT JOIN gdp_per_capita AS wealth ON wealth.country = country2
LEFT JOIN latest_indicators AS latest ON latest.country = country2
LEFT JOIN religion_share AS faith ON faith.country = country1
LEFT JOIN daily_weather AS sky ON sky.city = capital_city AND sky.date = facts.date
