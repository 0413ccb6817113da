-- The revision in force for each revised day, and how many the day has had.
-- uses: valid_revisions
SELECT *, count(*) OVER (PARTITION BY date, country) AS revisions
FROM valid_revisions
QUALIFY row_number() OVER (
    PARTITION BY date, country ORDER BY revised_at DESC, revision_id DESC
) = 1
