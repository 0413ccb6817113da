-- The current state of every revised day.
-- uses: winning_revisions
SELECT date, country, revision_id, confirmed, kind = 'withdraw' AS withdrawn, revisions
FROM winning_revisions
