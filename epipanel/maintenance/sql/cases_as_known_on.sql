-- The daily case figures as they stood at the end of 23 May 2021.
-- uses: country_days, valid_revisions
WITH in_force AS (
    SELECT DISTINCT ON (date, country) *
    FROM valid_revisions
    WHERE revised_at < TIMESTAMP '2021-05-24'
    ORDER BY revised_at DESC, revision_id DESC
)
SELECT *
FROM (
    SELECT country, date, confirmed AS cases, revision_id FROM in_force WHERE confirmed IS NOT NULL
    UNION ALL SELECT *, NULL FROM country_days ANTI JOIN in_force USING (date, country)
)
WHERE date <= DATE '2021-05-23'
