-- Per host: attempts delivered, distinct urls, and urls per fetch outcome.
WITH per_url AS (
    SELECT domain, url, count(*) AS n_rows,
           min(attempt) FILTER (WHERE attempt <= 3 AND status = 200 AND error IS NULL) AS ok_attempt,
           max(attempt) FILTER (WHERE attempt <= 3) AS m
    FROM (SELECT DISTINCT * FROM fetch_log) GROUP BY domain, url
), outcomes AS (
    SELECT domain, n_rows,
           CASE WHEN ok_attempt IS NOT NULL THEN 'ok' WHEN m >= 3 THEN 'failed' ELSE 'retry' END AS outcome
    FROM per_url
)
SELECT domain, sum(n_rows)::BIGINT AS n_attempts, count(*)::BIGINT AS n_urls,
       count(*) FILTER (WHERE outcome = 'ok')::BIGINT AS n_ok,
       count(*) FILTER (WHERE outcome = 'retry')::BIGINT AS n_retry,
       count(*) FILTER (WHERE outcome = 'failed')::BIGINT AS n_failed
FROM outcomes GROUP BY domain
