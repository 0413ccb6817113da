-- Countries by total cases, most first.
-- uses: country_totals
SELECT * FROM country_totals ORDER BY confirmed_total DESC NULLS LAST, country NULLS LAST
