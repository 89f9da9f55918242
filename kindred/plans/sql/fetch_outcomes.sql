-- Per url: ok at the first success within three attempts, else retry with backoff or failed.
WITH counted AS (
    SELECT DISTINCT fetch_id, url, attempt, status, error FROM fetch_log
), per_url AS (
    SELECT url,
           min(attempt) FILTER (WHERE attempt <= 3 AND status = 200 AND error IS NULL) AS ok_attempt,
           max(attempt) FILTER (WHERE attempt <= 3) AS m
    FROM counted GROUP BY url
)
SELECT url,
       CASE WHEN ok_attempt IS NOT NULL THEN 'ok' WHEN m >= 3 THEN 'failed' ELSE 'retry' END AS outcome,
       ok_attempt::INTEGER AS ok_attempt,
       CASE WHEN ok_attempt IS NOT NULL OR m >= 3 THEN NULL
            WHEN m IS NULL THEN 0 WHEN m = 1 THEN 2000 WHEN m = 2 THEN 3000 END::BIGINT AS retry_after_ms
FROM per_url
