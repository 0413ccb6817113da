-- Rows, null keys, repeats and conflicts of each source.
WITH keyed AS (
    SELECT 'covid19_basic_differences' AS table_name, to_json((date, country)) AS key,
        date IS NULL OR country IS NULL AS null_key, to_json(t) AS content
    FROM covid19_basic_differences AS t
    UNION ALL
    SELECT 'covid19_tests', to_json((date, country, entity)),
        date IS NULL OR country IS NULL OR entity IS NULL, to_json(t)
    FROM covid19_tests AS t
    UNION ALL
    SELECT 'lookup_table', to_json((country, province)), country IS NULL, to_json(t)
    FROM lookup_table AS t
    UNION ALL
    SELECT 'countries', to_json([iso3]), iso3 IS NULL, to_json(t)
    FROM countries AS t
    UNION ALL
    SELECT 'economies', to_json((country, year)), country IS NULL OR year IS NULL, to_json(t)
    FROM economies AS t
    UNION ALL
    SELECT 'life_expectancy', to_json((country, year)), country IS NULL OR year IS NULL, to_json(t)
    FROM life_expectancy AS t
    UNION ALL
    SELECT 'religions', to_json((country, year, religion)),
        country IS NULL OR year IS NULL OR religion IS NULL, to_json(t)
    FROM religions AS t
    UNION ALL
    SELECT 'weather', to_json((date, city, time)),
        date IS NULL OR city IS NULL OR time IS NULL, to_json(t)
    FROM weather AS t
), per_key AS (
    SELECT table_name, null_key, count(*) AS key_rows, count(DISTINCT content) AS variants
    FROM keyed
    GROUP BY table_name, key, null_key
)
SELECT
    table_name,
    coalesce(sum(key_rows), 0)::BIGINT AS row_count,
    coalesce(sum(key_rows) FILTER (null_key), 0)::BIGINT AS null_key_rows,
    coalesce(sum(key_rows - variants), 0)::BIGINT AS repeated_rows,
    count(*) FILTER (variants > 1) AS conflicting_keys,
    coalesce(max(key_rows), 0) AS largest_key_rows
FROM (
    SELECT unnest([
        'covid19_basic_differences', 'covid19_tests', 'lookup_table', 'countries', 'economies',
        'life_expectancy', 'religions', 'weather'
    ]) AS table_name
)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
