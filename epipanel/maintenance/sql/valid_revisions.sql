-- Each valid revision once, with no count on a withdrawal.
SELECT DISTINCT * REPLACE (if(kind = 'set', confirmed, NULL) AS confirmed)
FROM case_revisions
WHERE date IS NOT NULL AND country IS NOT NULL AND kind IN ('set', 'withdraw')
