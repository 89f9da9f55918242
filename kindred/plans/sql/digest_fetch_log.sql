-- Per url: outcome, distinct counted attempts, ok attempt, retry wait and the winning page.
WITH distinct_log AS (
    SELECT DISTINCT * FROM fetch_log
), per_url AS (
    SELECT url,
           count(DISTINCT attempt) FILTER (WHERE attempt <= 3) AS attempts_seen,
           min(attempt) FILTER (WHERE attempt <= 3 AND status = 200 AND error IS NULL) AS ok_attempt,
           max(attempt) FILTER (WHERE attempt <= 3) AS m,
           arg_min(fetch_id, (attempt, fetched_at, fetch_id))
               FILTER (WHERE attempt <= 3 AND status = 200 AND error IS NULL) AS fetch_id
    FROM distinct_log GROUP BY url
)
SELECT p.url,
       CASE WHEN p.ok_attempt IS NOT NULL THEN 'ok' WHEN p.m >= 3 THEN 'failed' ELSE 'retry' END AS outcome,
       p.attempts_seen::INTEGER AS attempts_seen,
       p.ok_attempt::INTEGER AS ok_attempt,
       CASE WHEN p.ok_attempt IS NOT NULL OR p.m >= 3 THEN NULL
            WHEN p.m IS NULL THEN 0 WHEN p.m = 1 THEN 2000 WHEN p.m = 2 THEN 3000 END::BIGINT AS retry_after_ms,
       p.fetch_id,
       (SELECT any_value(d.html) FROM distinct_log d WHERE d.fetch_id = p.fetch_id) AS html
FROM per_url p
