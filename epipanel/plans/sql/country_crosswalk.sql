-- The two spellings of each country, paired by code.
-- uses: national_population
SELECT national.country AS country1, national.iso3, countries.country AS country2
FROM national_population AS national
LEFT JOIN countries USING (iso3)
