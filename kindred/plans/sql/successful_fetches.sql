-- Fetches with status exactly 200 and no error, one row per fetch_id.
SELECT DISTINCT fetch_id, url, attempt, fetched_at, html FROM fetch_log WHERE status = 200 AND error IS NULL
