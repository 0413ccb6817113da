-- Code and population of every row without a province.
SELECT country, iso3, population FROM lookup_table WHERE province IS NULL
