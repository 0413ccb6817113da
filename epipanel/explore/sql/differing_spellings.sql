-- Countries whose code leads to another name or to none.
-- uses: country_crosswalk
SELECT DISTINCT * FROM country_crosswalk WHERE country1 IS DISTINCT FROM country2
