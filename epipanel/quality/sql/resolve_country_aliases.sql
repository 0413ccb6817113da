-- Every name with all the names and codes that it reaches through shared codes.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT country, iso3 FROM countries
    UNION SELECT country, iso3 FROM life_expectancy
    UNION SELECT country, iso3 FROM lookup_table WHERE province IS NULL
), reach AS (
    SELECT country AS name, country AS alias FROM links WHERE country IS NOT NULL
    UNION
    SELECT name, onward.country
    FROM reach
    JOIN links ON links.country = alias
    JOIN links AS onward ON onward.iso3 = links.iso3 AND onward.country IS NOT NULL
)
SELECT name, min(alias) AS canonical, count(DISTINCT alias) AS names, count(DISTINCT iso3) AS codes
FROM reach
JOIN links ON links.country = alias
GROUP BY name
