-- Each country's runs of revisions that are at most 30 minutes apart.
SELECT
    country, min(revised_at) AS first_at, max(revised_at) AS last_at, count(*) AS revisions,
    count(*) FILTER (kind = 'withdraw') AS withdrawals, min(date) AS oldest_date
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY country ORDER BY revised_at) AS burst
    FROM (
        SELECT
            *,
            revised_at - INTERVAL 30 MINUTES
                > lag(revised_at) OVER (PARTITION BY country ORDER BY revised_at) AS opens
        FROM (SELECT DISTINCT * FROM case_revisions WHERE country IS NOT NULL)
    )
)
GROUP BY country, burst
