-- Urls to fetch again: next attempt number and the earliest time it may run.
WITH per_url AS (
    SELECT url,
           min(attempt) FILTER (WHERE attempt <= 3 AND status = 200 AND error IS NULL) AS ok_attempt,
           max(attempt) FILTER (WHERE attempt <= 3) AS m,
           max(fetched_at) FILTER (WHERE attempt <= 3) AS last_at
    FROM fetch_log GROUP BY url
)
SELECT url, (m + 1)::INTEGER AS next_attempt,
       last_at + to_milliseconds(CASE WHEN m = 1 THEN 2000 WHEN m = 2 THEN 3000 ELSE 0 END) AS not_before
FROM per_url WHERE ok_attempt IS NULL AND m IS NOT NULL AND m < 3
