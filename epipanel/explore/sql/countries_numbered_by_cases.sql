-- All countries numbered by total cases.
-- uses: country_totals
SELECT *, row_number() OVER (ORDER BY confirmed_total DESC NULLS LAST, country NULLS LAST) AS place
FROM country_totals
