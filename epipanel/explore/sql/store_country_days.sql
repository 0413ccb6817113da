-- One case figure per country and day, which storing doesn't change.
-- uses: country_days
SELECT * FROM country_days
