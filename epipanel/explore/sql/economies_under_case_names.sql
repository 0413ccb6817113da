-- The yearly indicators under the case table's country names.
-- uses: country_crosswalk
SELECT economies.* REPLACE (country1 AS country)
FROM economies
LEFT JOIN country_crosswalk ON country2 = country
