-- The case table with every revised day replaced or removed.
-- uses: winning_revisions
SELECT date, country, confirmed, revision_id FROM winning_revisions WHERE kind = 'set'
UNION ALL
SELECT date, country, confirmed, NULL
FROM covid19_basic_differences
ANTI JOIN winning_revisions USING (date, country)
