-- The nearest known spelling of each unmatched name, by comparing it with every candidate.
-- DuckDB measures edits in bytes, so each pair's characters are first mapped to single bytes.
WITH known AS (
    SELECT kind, suggestion, count(*) AS uses, lower(trim(split_part(suggestion, '[', 1), ' ')) AS b
    FROM (
        SELECT 'country' AS kind, country AS suggestion FROM lookup_table WHERE province IS NULL
        UNION ALL SELECT 'city', city FROM weather
    )
    GROUP BY kind, suggestion
), unmatched AS (
    SELECT *, lower(trim(split_part(name, '[', 1), ' ')) AS a
    FROM (
        SELECT 'country' AS kind, country AS name FROM covid19_basic_differences
        UNION SELECT 'country', country FROM covid19_tests
        UNION SELECT 'city', capital_city FROM countries
        EXCEPT SELECT kind, suggestion FROM known
    )
), measured AS (
    SELECT
        *,
        array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(a, letters, bytes), translate(b, letters, bytes)) AS edits
    FROM unmatched
    JOIN known USING (kind)
    WHERE abs(length(a) - length(b)) <= 2
)
SELECT
    kind, name,
    first(measured.suggestion ORDER BY edits, uses DESC, measured.suggestion) AS suggestion,
    min(edits)::INTEGER AS distance, count(*) AS candidates
FROM measured
WHERE edits <= 2
GROUP BY kind, name
