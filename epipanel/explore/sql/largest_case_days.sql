-- The ten country-days with most cases.
-- uses: country_days
SELECT (row_number() OVER (ORDER BY cases DESC, country, date))::INTEGER AS place, *
FROM country_days
QUALIFY place <= 10
