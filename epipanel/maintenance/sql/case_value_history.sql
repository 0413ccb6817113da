-- The versions of each revised day, with the time that each was in force.
-- uses: valid_revisions
SELECT
    country, date, (row_number() OVER day)::INTEGER AS version, revision_id, kind, confirmed,
    revised_at AS valid_from, lead(revised_at) OVER day AS valid_to
FROM (
    SELECT * FROM valid_revisions
    WINDOW issued AS (PARTITION BY date, country ORDER BY revised_at, revision_id)
    QUALIFY kind IS DISTINCT FROM lag(kind) OVER issued
        OR confirmed IS DISTINCT FROM lag(confirmed) OVER issued
)
WINDOW day AS (PARTITION BY date, country ORDER BY revised_at, revision_id)
